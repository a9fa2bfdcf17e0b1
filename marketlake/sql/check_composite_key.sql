-- Order lines whose (order_id, order_item_id) has a null part or is shared with another row.
SELECT i.order_id, i.order_item_id, CASE WHEN i.order_id IS NULL OR i.order_item_id IS NULL THEN NULL ELSE c.n END AS occurrences
FROM order_items i
LEFT JOIN (SELECT order_id, order_item_id, count(*) AS n FROM order_items
           WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 1, 2) c
  ON c.order_id = i.order_id AND c.order_item_id = i.order_item_id
WHERE i.order_id IS NULL OR i.order_item_id IS NULL OR c.n > 1
