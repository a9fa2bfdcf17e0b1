-- Payment installments below zero, and payment values below zero once rounded to cents.
SELECT order_id, payment_sequential, 'payment_installments' AS column_name, CAST(payment_installments AS DOUBLE) AS value
FROM order_payments WHERE payment_installments < 0
UNION ALL SELECT order_id, payment_sequential, 'payment_value', payment_value FROM order_payments WHERE round(payment_value, 2) < 0
