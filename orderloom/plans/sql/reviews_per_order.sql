-- The mean score and the number of each order's reviews.
SELECT order_id, avg(review_score) AS avg_review_score, count(review_id) AS review_count
FROM silver_reviews
GROUP BY order_id
