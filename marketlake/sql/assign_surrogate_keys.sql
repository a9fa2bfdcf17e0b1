-- Distinct payment method codes numbered 1..n in code order.
SELECT CAST(row_number() OVER (ORDER BY payment_type) AS INTEGER) AS payment_type_id, payment_type AS payment_type_code
FROM (SELECT DISTINCT payment_type FROM order_payments WHERE payment_type IS NOT NULL)
