-- Order rows with a null or unusable purchase time.
SELECT order_id, order_purchase_timestamp, CASE WHEN order_purchase_timestamp IS NULL THEN 'null' ELSE 'unparsable' END AS reason FROM shop_orders WHERE order_purchase_timestamp IS NULL OR NOT regexp_full_match(order_purchase_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') OR try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL
