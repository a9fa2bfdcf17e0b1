-- Purchase days with an order, ascending, null first.
SELECT DISTINCT CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders ORDER BY 1 NULLS FIRST
