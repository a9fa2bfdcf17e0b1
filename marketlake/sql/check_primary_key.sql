-- Order rows whose order_id is null or shared with another row.
SELECT o.order_id, CASE WHEN o.order_id IS NULL THEN NULL ELSE c.n END AS occurrences
FROM shop_orders o
LEFT JOIN (SELECT order_id, count(*) AS n FROM shop_orders WHERE order_id IS NOT NULL GROUP BY 1) c ON c.order_id = o.order_id
WHERE o.order_id IS NULL OR c.n > 1
