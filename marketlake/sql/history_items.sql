-- Lines of orders purchased before the middle purchase day.
WITH
dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
param AS (SELECT min(purchase_date) + CAST((max(purchase_date) - min(purchase_date)) // 2 AS INTEGER) AS d FROM dated)
SELECT i.* FROM order_items i JOIN dated d ON i.order_id = d.order_id, param WHERE d.purchase_date < param.d
