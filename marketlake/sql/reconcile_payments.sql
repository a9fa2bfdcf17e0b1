WITH money AS (
  SELECT order_id, price::varchar::decimal(19,2) + coalesce(freight_value::varchar::decimal(19,2), 0) AS due, 0 AS paid FROM (SELECT DISTINCT * FROM order_items)
  UNION ALL
  SELECT order_id, 0, payment_value::varchar::decimal(19,2) FROM (SELECT DISTINCT * FROM order_payments)
)
SELECT order_id, sum(due) AS due, sum(paid) AS paid, sum(paid) - sum(due) AS difference FROM money GROUP BY order_id HAVING sum(due) <> sum(paid)
