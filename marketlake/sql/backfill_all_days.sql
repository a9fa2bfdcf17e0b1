-- Manifest of the whole daily lake: rows per dataset and order day, zeros included.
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
payments_ds AS (SELECT p.*, d.purchase_date FROM order_payments p JOIN dated d ON p.order_id = d.order_id),
counts AS (
  SELECT 'orders' AS dataset, purchase_date, count(*) AS n FROM dated GROUP BY 2
  UNION ALL SELECT 'order-reviews', purchase_date, count(*) FROM reviews_ds GROUP BY 2
  UNION ALL SELECT 'order-items', purchase_date, count(*) FROM items GROUP BY 2
  UNION ALL SELECT 'order-payments', purchase_date, count(*) FROM payments_ds GROUP BY 2
  UNION ALL SELECT 'customers', purchase_date, count(*) FROM customers_ds GROUP BY 2
  UNION ALL SELECT 'sellers', purchase_date, count(*) FROM sellers_ds GROUP BY 2
  UNION ALL SELECT 'products', purchase_date, count(*) FROM products_ds GROUP BY 2),
names AS (SELECT * FROM (VALUES ('orders'), ('order-reviews'), ('order-items'), ('order-payments'), ('customers'), ('sellers'), ('products')) v(dataset)),
grid AS (SELECT n.dataset, d.purchase_date FROM names n CROSS JOIN (SELECT DISTINCT purchase_date FROM dated) d)
SELECT g.dataset, g.purchase_date, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count FROM grid g LEFT JOIN counts c ON c.dataset = g.dataset AND c.purchase_date = g.purchase_date
