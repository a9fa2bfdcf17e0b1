-- Lines and revenue per month and category, English names where there are any.
WITH dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
categories AS (
  SELECT DISTINCT product_id, coalesce(n.product_category_name_english, trim(lower(p.product_category_name))) AS category
  FROM catalog_products p LEFT JOIN category_names n ON n.product_category_name = trim(lower(p.product_category_name))
  WHERE p.product_category_name IS NOT NULL)
SELECT month, category, count(*) AS line_count, sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(19,2))) AS revenue
FROM (SELECT DISTINCT * FROM order_items)
JOIN (SELECT DISTINCT order_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month FROM dated) USING (order_id)
LEFT JOIN categories USING (product_id)
GROUP BY ALL
