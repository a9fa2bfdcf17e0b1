-- Distinct keys of the first-seen datasets with their day.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
items AS (SELECT i.*, d.purchase_date FROM order_items i JOIN dated d ON i.order_id = d.order_id),
new_orders AS (SELECT t.* FROM dated t WHERE NOT EXISTS (SELECT 1 FROM dated h WHERE h.customer_id = t.customer_id AND h.purchase_date < t.purchase_date)),
new_seller_items AS (SELECT t.* FROM items t WHERE NOT EXISTS (SELECT 1 FROM items h WHERE h.seller_id = t.seller_id AND h.purchase_date < t.purchase_date)),
new_product_items AS (SELECT t.* FROM items t WHERE NOT EXISTS (SELECT 1 FROM items h WHERE h.product_id = t.product_id AND h.purchase_date < t.purchase_date)),
customers_ds AS (SELECT b.*, n.purchase_date FROM new_orders n JOIN buyers b ON b.customer_id = n.customer_id),
sellers_ds AS (SELECT m.*, n.purchase_date FROM new_seller_items n JOIN merchants m ON m.seller_id = n.seller_id),
products_ds AS (SELECT p.*, n.purchase_date FROM new_product_items n JOIN catalog_products p ON p.product_id = n.product_id),
reviews_ds AS (SELECT r.*, d.purchase_date FROM order_reviews r JOIN dated d ON r.order_id = d.order_id),
payments_ds AS (SELECT p.*, d.purchase_date FROM order_payments p JOIN dated d ON p.order_id = d.order_id)
SELECT DISTINCT 'customer' AS entity, CAST(customer_id AS VARCHAR) AS entity_key, purchase_date AS first_day FROM customers_ds
UNION ALL SELECT DISTINCT 'seller', CAST(seller_id AS VARCHAR), purchase_date FROM sellers_ds
UNION ALL SELECT DISTINCT 'product', product_id, purchase_date FROM products_ds
