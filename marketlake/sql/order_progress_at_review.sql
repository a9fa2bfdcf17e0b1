WITH times AS (
  SELECT order_id, place, milestone,
         CASE WHEN regexp_full_match(raw, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}') THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') END AS reached_at
  FROM (SELECT order_id, 0 AS place, 'purchased' AS milestone, order_purchase_timestamp AS raw FROM shop_orders
        UNION ALL SELECT order_id, 1, 'approved', order_approved_at FROM shop_orders
        UNION ALL SELECT order_id, 2, 'shipped', order_delivered_carrier_date FROM shop_orders
        UNION ALL SELECT order_id, 3, 'delivered', order_delivered_customer_date FROM shop_orders)
), reviews AS (
  SELECT row_number() OVER () AS n, review_id, order_id,
         CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
              THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS created
  FROM order_reviews
)
SELECT r.review_id, r.order_id, t.milestone, t.reached_at
FROM reviews r LEFT JOIN times t ON r.order_id = t.order_id AND t.reached_at <= r.created
QUALIFY row_number() OVER (PARTITION BY r.n ORDER BY t.reached_at DESC NULLS LAST, t.place DESC) = 1
