-- Lines, revenue and freight per seller and purchase day; repeated line and order rows count once.
WITH dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT seller_id, purchase_date, count(*) AS line_count, sum(CAST(CAST(price AS VARCHAR) AS DECIMAL(19,2))) AS revenue, coalesce(sum(CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(19,2))), 0) AS freight
FROM (SELECT DISTINCT * FROM order_items) JOIN (SELECT DISTINCT order_id, purchase_date FROM dated) USING (order_id)
GROUP BY ALL
