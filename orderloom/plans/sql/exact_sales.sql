-- Sold items with their order's review score and exact payment total.
WITH paid AS (
    SELECT order_id, sum(payment_value) AS total_payment_value FROM current_payments GROUP BY ALL
)
SELECT s.*, coalesce(avg_review_score, 0) AS review_score, total_payment_value
FROM sold_items s LEFT JOIN reviews_per_order USING (order_id) LEFT JOIN paid USING (order_id)
