-- Reviews under the purchase day of their order.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
reviews_ds AS (SELECT r.*, d.purchase_date FROM order_reviews r JOIN dated d ON r.order_id = d.order_id)
SELECT * FROM reviews_ds
