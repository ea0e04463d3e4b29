-- Each listed seller's figures, with every order weighing the same.
WITH per_order AS (
    SELECT seller_id, order_id, customer_unique_id, delivered_at > est_delivery_date AS is_late,
        review_score, count(*) AS items, sum(item_price) AS earned
    FROM exact_sales LEFT JOIN silver_customers USING (customer_id)
    GROUP BY ALL
)
SELECT seller_id, coalesce(sum(items), 0)::BIGINT AS item_count, count(order_id) AS order_count,
    count(DISTINCT customer_unique_id) AS buyer_count, coalesce(sum(earned), 0)::DOUBLE AS revenue,
    avg(is_late::INTEGER) AS late_order_share,
    avg(review_score) FILTER (review_score > 0) AS avg_review_score
FROM silver_sellers LEFT JOIN per_order USING (seller_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
