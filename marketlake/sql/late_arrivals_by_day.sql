WITH placed AS (
  SELECT DISTINCT order_id, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S')::date AS purchase_date
  FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL
), arrived AS (
  SELECT order_id, min(CASE WHEN regexp_full_match(loaded_at, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(loaded_at, '%Y-%m-%d %H:%M:%S') END)::date AS load_day
  FROM order_loads GROUP BY order_id
), both_days AS (SELECT p.*, load_day FROM placed p LEFT JOIN arrived a ON p.order_id = a.order_id),
waits AS (SELECT unnest(range(0, 2000)) AS wait),
days AS (
  SELECT purchase_date, count(*) AS orders, count(*) FILTER (load_day <= purchase_date + 1) AS next_day_orders,
         count(*) FILTER (load_day IS NULL) AS unloaded_orders, max(load_day) AS last_load_day, list(load_day) AS loads
  FROM both_days GROUP BY purchase_date
)
SELECT purchase_date, orders, next_day_orders, unloaded_orders, last_load_day,
       (SELECT min(wait) FROM waits WHERE 100 * len(list_filter(loads, lambda d: d IS NOT NULL AND d <= purchase_date + wait::int)) >= 99 * orders) AS days_to_99_percent
FROM days
