-- Payments labelled from the shop's five payment methods.
WITH m(method_id, method_name, method_type, supported) AS (VALUES
  ('credit_card', 'Credit Card', 'card', true), ('debit_card', 'Debit Card', 'card', true),
  ('paypal', 'PayPal', 'wallet', false), ('stripe', 'Stripe', 'gateway', true),
  ('cash_on_delivery', 'Cash on Delivery', 'cod', true))
SELECT p.id AS payment_id, p.payment_method, m.method_name, m.method_type, m.supported
FROM payments p LEFT JOIN m ON m.method_id = p.payment_method
