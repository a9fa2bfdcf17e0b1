-- Row, non-null and distinct counts of the profiled key columns (exact; the job estimates them).
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(order_id) AS non_null, CAST(count(DISTINCT order_id) AS DOUBLE) AS distinct_estimate FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(customer_id) AS non_null, CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_estimate FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(order_id) AS non_null, CAST(count(DISTINCT order_id) AS DOUBLE) AS distinct_estimate FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(product_id) AS non_null, CAST(count(DISTINCT product_id) AS DOUBLE) AS distinct_estimate FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(seller_id) AS non_null, CAST(count(DISTINCT seller_id) AS DOUBLE) AS distinct_estimate FROM order_items
UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS row_count, count(order_id) AS non_null, CAST(count(DISTINCT order_id) AS DOUBLE) AS distinct_estimate FROM order_payments
UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS row_count, count(review_id) AS non_null, CAST(count(DISTINCT review_id) AS DOUBLE) AS distinct_estimate FROM order_reviews
UNION ALL SELECT 'buyers' AS table_name, 'customer_id' AS column_name, count(*) AS row_count, count(customer_id) AS non_null, CAST(count(DISTINCT customer_id) AS DOUBLE) AS distinct_estimate FROM buyers
UNION ALL SELECT 'merchants' AS table_name, 'seller_id' AS column_name, count(*) AS row_count, count(seller_id) AS non_null, CAST(count(DISTINCT seller_id) AS DOUBLE) AS distinct_estimate FROM merchants
UNION ALL SELECT 'catalog_products' AS table_name, 'product_id' AS column_name, count(*) AS row_count, count(product_id) AS non_null, CAST(count(DISTINCT product_id) AS DOUBLE) AS distinct_estimate FROM catalog_products
UNION ALL SELECT 'geo_points' AS table_name, 'location_id' AS column_name, count(*) AS row_count, count(location_id) AS non_null, CAST(count(DISTINCT location_id) AS DOUBLE) AS distinct_estimate FROM geo_points
UNION ALL SELECT 'category_names' AS table_name, 'product_category_name' AS column_name, count(*) AS row_count, count(product_category_name) AS non_null, CAST(count(DISTINCT product_category_name) AS DOUBLE) AS distinct_estimate FROM category_names
UNION ALL SELECT 'lead_contacts' AS table_name, 'mql_id' AS column_name, count(*) AS row_count, count(mql_id) AS non_null, CAST(count(DISTINCT mql_id) AS DOUBLE) AS distinct_estimate FROM lead_contacts
UNION ALL SELECT 'won_deals' AS table_name, 'mql_id' AS column_name, count(*) AS row_count, count(mql_id) AS non_null, CAST(count(DISTINCT mql_id) AS DOUBLE) AS distinct_estimate FROM won_deals
