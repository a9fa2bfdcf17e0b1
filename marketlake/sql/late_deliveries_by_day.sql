-- Delivered, late and unreadable deliveries per purchase day, each counting different orders.
WITH dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
read AS (
  SELECT purchase_date, order_id, order_delivered_customer_date AS given,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN CAST(try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS DATE) END AS delivered,
    CAST(try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS estimated
  FROM dated),
orders AS (
  SELECT purchase_date, order_id, bool_or(delivered IS NOT NULL AND estimated IS NOT NULL) AS readable,
    coalesce(bool_or(delivered > estimated), false) AS late, bool_or(given IS NOT NULL) AS given
  FROM read GROUP BY ALL)
SELECT purchase_date, count(*) FILTER (readable) AS delivered_orders, count(*) FILTER (late) AS late_orders,
  count(*) FILTER (given AND NOT readable) AS malformed_orders
FROM orders GROUP BY ALL
