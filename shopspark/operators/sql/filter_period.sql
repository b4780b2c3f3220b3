-- Purchases of the last seven days before the reporting instant, and any after it.
SELECT id, created_at FROM purchases WHERE created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 7 DAY
