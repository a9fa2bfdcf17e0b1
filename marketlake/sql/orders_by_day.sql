-- Every dated order row with its purchase day.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL)
SELECT * FROM dated
