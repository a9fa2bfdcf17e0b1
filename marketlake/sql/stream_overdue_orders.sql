WITH times AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_purchase_timestamp, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') END AS purchased,
         CASE WHEN regexp_full_match(order_estimated_delivery_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS estimated,
         CASE WHEN regexp_full_match(order_delivered_customer_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS delivered
  FROM shop_orders
), clock AS (SELECT max(purchased)::date AS today FROM times)
SELECT order_id, max(estimated)::date AS estimated_day, date_diff('day', max(estimated)::date, any_value(today)) AS days_overdue
FROM times, clock GROUP BY order_id
HAVING count(delivered) = 0 AND max(estimated)::date < any_value(today)
