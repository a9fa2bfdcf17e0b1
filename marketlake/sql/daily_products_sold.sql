-- Product records of every line sold, under the line's purchase day.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
items AS (SELECT i.*, d.purchase_date FROM order_items i JOIN dated d ON i.order_id = d.order_id)
SELECT p.*, i.purchase_date FROM items i JOIN catalog_products p ON p.product_id = i.product_id
