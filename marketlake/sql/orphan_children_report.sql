-- Orphan child rows and values per reference.
SELECT 'order_items' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.order_id) AS BIGINT) AS orphan_keys FROM order_items c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_payments' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.order_id) AS BIGINT) AS orphan_keys FROM order_payments c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_reviews' AS child_table, 'order_id' AS child_column, 'shop_orders' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.order_id) AS BIGINT) AS orphan_keys FROM order_reviews c WHERE c.order_id IS NOT NULL AND c.order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'order_items' AS child_table, 'product_id' AS child_column, 'catalog_products' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.product_id) AS BIGINT) AS orphan_keys FROM order_items c WHERE c.product_id IS NOT NULL AND c.product_id NOT IN (SELECT product_id FROM catalog_products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'order_items' AS child_table, 'seller_id' AS child_column, 'merchants' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.seller_id) AS BIGINT) AS orphan_keys FROM order_items c WHERE c.seller_id IS NOT NULL AND c.seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'won_deals' AS child_table, 'seller_id' AS child_column, 'merchants' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.seller_id) AS BIGINT) AS orphan_keys FROM won_deals c WHERE c.seller_id IS NOT NULL AND c.seller_id NOT IN (SELECT seller_id FROM merchants WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'shop_orders' AS child_table, 'customer_id' AS child_column, 'buyers' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.customer_id) AS BIGINT) AS orphan_keys FROM shop_orders c WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'buyers' AS child_table, 'location_id' AS child_column, 'geo_points' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.location_id) AS BIGINT) AS orphan_keys FROM buyers c WHERE c.location_id IS NOT NULL AND c.location_id NOT IN (SELECT location_id FROM geo_points WHERE location_id IS NOT NULL)
UNION ALL SELECT 'merchants' AS child_table, 'location_id' AS child_column, 'geo_points' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.location_id) AS BIGINT) AS orphan_keys FROM merchants c WHERE c.location_id IS NOT NULL AND c.location_id NOT IN (SELECT location_id FROM geo_points WHERE location_id IS NOT NULL)
UNION ALL SELECT 'won_deals' AS child_table, 'mql_id' AS child_column, 'lead_contacts' AS parent_table, CAST(count(*) AS BIGINT) AS orphan_rows, CAST(count(DISTINCT c.mql_id) AS BIGINT) AS orphan_keys FROM won_deals c WHERE c.mql_id IS NOT NULL AND c.mql_id NOT IN (SELECT mql_id FROM lead_contacts WHERE mql_id IS NOT NULL)
