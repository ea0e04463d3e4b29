-- The order-grain fact.
WITH contents AS (
    SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers,
        sum(item_price + freight_cost)::DOUBLE AS order_value
    FROM current_items
    GROUP BY order_id
)
SELECT order_id, customer_id, order_status, purchased_at, coalesce(items, 0) AS item_count,
    coalesce(sellers, 0) AS seller_count, order_value, total_payment_value, avg_review_score,
    (delivered_at::DATE - purchased_at::DATE)::INTEGER AS delivery_days,
    delivered_at > est_delivery_date AS is_late
FROM silver_orders
LEFT JOIN contents USING (order_id)
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
WHERE order_id IS NOT NULL
