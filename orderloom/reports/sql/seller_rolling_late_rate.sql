-- Each seller's late share over the 30 days that end on a delivery day.
WITH daily AS (
    SELECT seller_id, delivered_at::DATE AS delivery_date, count(*) AS items,
        count(*) FILTER (delivered_at > est_delivery_date) AS late
    FROM sold_items SEMI JOIN raw_sellers USING (seller_id)
    WHERE (delivered_at > est_delivery_date) IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, today.delivery_date, today.items AS day_items,
    sum(past.items)::BIGINT AS window_items, sum(past.late)::BIGINT AS window_late,
    sum(past.late) / sum(past.items) AS late_share
FROM daily today JOIN daily past USING (seller_id)
WHERE today.delivery_date - past.delivery_date BETWEEN 0 AND 29
GROUP BY ALL
