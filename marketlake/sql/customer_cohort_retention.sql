-- Customers active in each month after the month of their first purchase.
WITH dated AS (SELECT *, CAST(strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS purchase_date FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month FROM dated WHERE customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_customers, cohort_customers
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY ALL
