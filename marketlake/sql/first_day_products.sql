-- Product records on the product's first selling day, once per line.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
items AS (SELECT i.*, d.purchase_date FROM order_items i JOIN dated d ON i.order_id = d.order_id),
new_product_items AS (SELECT t.* FROM items t WHERE NOT EXISTS (SELECT 1 FROM items h WHERE h.product_id = t.product_id AND h.purchase_date < t.purchase_date)),
products_ds AS (SELECT p.*, n.purchase_date FROM new_product_items n JOIN catalog_products p ON p.product_id = n.product_id)
SELECT * FROM products_ds
