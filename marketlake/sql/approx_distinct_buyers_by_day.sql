-- Dated order rows and distinct buyers per purchase day (exact; the job estimates them).
SELECT CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date,
       count(*) AS order_rows, CAST(count(DISTINCT customer_id) AS DOUBLE) AS buyers_estimate
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
