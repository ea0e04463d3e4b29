-- Each buyer's quintile for recency, frequency and spend, and the segment that these give.
WITH figures AS (
    SELECT customer_unique_id, max(purchase_date) AS last_purchase,
        count(DISTINCT order_id) AS order_count, coalesce(sum(total_item_value), 0) AS spent
    FROM sold_items JOIN silver_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
    GROUP BY ALL
), scores AS (
    SELECT customer_unique_id, last_purchase, order_count, spent::DOUBLE AS spend,
        count(*) OVER () AS buyers,
        (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // buyers)::INTEGER AS recency_score,
        (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // buyers)::INTEGER AS frequency_score,
        (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // buyers)::INTEGER AS spend_score
    FROM figures
)
SELECT * EXCLUDE (buyers),
    if(frequency_score >= 4 OR spend_score >= 4,
        if(recency_score >= 3, 'best', 'at_risk'),
        if(recency_score >= 3, 'occasional', 'lapsed')) AS segment
FROM scores
