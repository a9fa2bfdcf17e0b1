-- Buyer records on the customer's first purchase day, once per order.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
new_orders AS (SELECT t.* FROM dated t WHERE NOT EXISTS (SELECT 1 FROM dated h WHERE h.customer_id = t.customer_id AND h.purchase_date < t.purchase_date)),
customers_ds AS (SELECT b.*, n.purchase_date FROM new_orders n JOIN buyers b ON b.customer_id = n.customer_id)
SELECT * FROM customers_ds
