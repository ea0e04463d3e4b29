-- Every exported review row, typed.
SELECT review_id, order_id, as_int(review_score) AS review_score, review_comment, export_date
FROM raw_order_reviews
