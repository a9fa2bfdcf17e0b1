-- Reviews whose non-null review_id occurs on more than one row.
SELECT r.review_id, r.order_id, c.n AS occurrences
FROM order_reviews r JOIN (SELECT review_id, count(*) AS n FROM order_reviews WHERE review_id IS NOT NULL GROUP BY 1) c
  ON c.review_id = r.review_id
WHERE c.n > 1
