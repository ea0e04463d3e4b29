-- New, open and overdue orders per day, by testing each order on each day since its purchase.
WITH live AS (
    SELECT purchased_at::DATE AS bought, delivered_at::DATE AS arrived,
        est_delivery_date::DATE AS due
    FROM silver_orders
    WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL
        AND coalesce(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
), days AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS day FROM live
)
SELECT day AS backlog_date, count(*) FILTER (bought = day) AS new_orders,
    count(*) FILTER (arrived IS NULL OR arrived > day) AS open_orders,
    count(*) FILTER ((arrived IS NULL OR arrived > day) AND due <= day) AS overdue_orders
FROM days JOIN live ON bought <= day
GROUP BY day
