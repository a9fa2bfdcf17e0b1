-- Order timestamp values that are not a real yyyy-M-d H:m:s time (one- or two-digit fields).
WITH vals AS (
  SELECT order_id, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS v FROM shop_orders
  UNION ALL SELECT order_id, 'order_approved_at', order_approved_at FROM shop_orders
  UNION ALL SELECT order_id, 'order_delivered_carrier_date', order_delivered_carrier_date FROM shop_orders
  UNION ALL SELECT order_id, 'order_delivered_customer_date', order_delivered_customer_date FROM shop_orders
  UNION ALL SELECT order_id, 'order_estimated_delivery_date', order_estimated_delivery_date FROM shop_orders),
parts AS (
  SELECT *, regexp_extract(v, '^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$', ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
  FROM vals WHERE v IS NOT NULL)
SELECT order_id, column_name, v AS bad_value FROM parts
WHERE p.y = '' OR TRY_CAST(p.s AS INTEGER) >= 60 OR TRY_CAST(p.mi AS INTEGER) >= 60 OR TRY_CAST(p.h AS INTEGER) >= 24
   OR try_strptime(p.y || '-' || lpad(p.mo, 2, '0') || '-' || lpad(p.d, 2, '0'), '%Y-%m-%d') IS NULL
