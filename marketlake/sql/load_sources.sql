-- Row and column counts of the nine exports.
SELECT 'shop_orders' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS INTEGER) AS column_count FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count FROM order_items
UNION ALL SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count FROM order_payments
UNION ALL SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(7 AS INTEGER) AS column_count FROM order_reviews
UNION ALL SELECT 'buyers' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count FROM buyers
UNION ALL SELECT 'merchants' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(5 AS INTEGER) AS column_count FROM merchants
UNION ALL SELECT 'catalog_products' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(9 AS INTEGER) AS column_count FROM catalog_products
UNION ALL SELECT 'geo_points' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(6 AS INTEGER) AS column_count FROM geo_points
UNION ALL SELECT 'category_names' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(2 AS INTEGER) AS column_count FROM category_names
