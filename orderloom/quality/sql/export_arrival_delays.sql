-- The calendar months from a purchase to the first export of each of its rows.
WITH firsts (dataset, order_id, arrived) AS (
    SELECT 'raw_orders', order_id, min(export_date) FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'raw_order_items', order_id, min(export_date) FROM typed_items
    GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'raw_order_payments', order_id, min(export_date) FROM typed_payments
    GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'raw_order_reviews', order_id, min(export_date) FROM raw_order_reviews
    GROUP BY order_id, review_id
), delays AS (
    SELECT dataset, date_diff('month', purchased_at::DATE, arrived)::INTEGER AS months,
        cume_dist() OVER (PARTITION BY dataset ORDER BY months) AS cumulative_share
    FROM firsts JOIN silver_orders USING (order_id)
    WHERE purchased_at IS NOT NULL
)
SELECT dataset, months AS months_after_purchase, count(*) AS key_count, cumulative_share
FROM delays
GROUP BY ALL
