-- Accounts without the password.
SELECT id, name, email, role, avatar, is_active, created_at, updated_at FROM accounts
