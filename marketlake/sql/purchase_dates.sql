-- Purchase text parsed to a timestamp and a day.
SELECT order_id, order_purchase_timestamp, strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS purchase_ts, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders
