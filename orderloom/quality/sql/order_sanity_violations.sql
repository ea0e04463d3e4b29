-- Orders with an impossible timeline or a review score outside 1 to 5.
WITH steps (order_id, rule_name, later, earlier) AS (
    SELECT order_id, 'approved_before_purchase', approved_at, purchased_at FROM silver_orders
    UNION ALL
    SELECT order_id, 'handoff_before_approval', carrier_handoff, approved_at FROM silver_orders
    UNION ALL
    SELECT order_id, 'delivered_before_handoff', delivered_at, carrier_handoff FROM silver_orders
    UNION ALL
    SELECT order_id, 'delivered_before_purchase', delivered_at, purchased_at FROM silver_orders
), broken AS (
    SELECT order_id, rule_name, date_sub('second', later, earlier) AS gap_seconds FROM steps
    WHERE later < earlier
    UNION SELECT order_id, 'delivered_without_time', NULL FROM silver_orders
    WHERE order_status = 'DELIVERED' AND delivered_at IS NULL
    UNION SELECT order_id, 'score_out_of_range', NULL
    FROM silver_orders JOIN silver_reviews USING (order_id)
    WHERE review_score < 1 OR review_score > 5
)
SELECT * FROM broken WHERE order_id IS NOT NULL
