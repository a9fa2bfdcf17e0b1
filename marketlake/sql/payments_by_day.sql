-- Payments under the purchase day of their order.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
payments_ds AS (SELECT p.*, d.purchase_date FROM order_payments p JOIN dated d ON p.order_id = d.order_id)
SELECT * FROM payments_ds
