-- Reviews whose score lies outside 1 to 5.
SELECT review_id, order_id, review_score FROM order_reviews WHERE review_score NOT BETWEEN 1 AND 5
