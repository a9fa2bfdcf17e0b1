-- Dated orders with no order of the same customer on an earlier day.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
new_orders AS (SELECT t.* FROM dated t WHERE NOT EXISTS (SELECT 1 FROM dated h WHERE h.customer_id = t.customer_id AND h.purchase_date < t.purchase_date))
SELECT * FROM new_orders
