-- Merchant records on the seller's first selling day, once per line.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
items AS (SELECT i.*, d.purchase_date FROM order_items i JOIN dated d ON i.order_id = d.order_id),
new_seller_items AS (SELECT t.* FROM items t WHERE NOT EXISTS (SELECT 1 FROM items h WHERE h.seller_id = t.seller_id AND h.purchase_date < t.purchase_date)),
sellers_ds AS (SELECT m.*, n.purchase_date FROM new_seller_items n JOIN merchants m ON m.seller_id = n.seller_id)
SELECT * FROM sellers_ds
