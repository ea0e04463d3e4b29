-- The Kaplan-Meier share of each state's orders that have arrived after a number of days.
WITH waits AS (
    SELECT state, delivered_at IS NOT NULL AS arrived,
        (coalesce(delivered_at::DATE, (SELECT max(export_date) FROM raw_orders))
            - purchased_at::DATE)::INTEGER AS days
    FROM silver_orders JOIN dim_customer USING (customer_id)
    WHERE order_id IS NOT NULL AND coalesce(order_status, '') NOT IN ('CANCELED', 'UNAVAILABLE')
), steps AS (
    SELECT state, days, count(*) AS delivered_orders FROM waits
    WHERE arrived AND days >= 0
    GROUP BY ALL
), exposed AS (
    SELECT s.state, s.days, count(*) AS waiting_orders, delivered_orders
    FROM steps s JOIN waits w ON w.state IS NOT DISTINCT FROM s.state AND w.days >= s.days
    GROUP BY ALL
)
SELECT *, 1 - product(1 - delivered_orders / waiting_orders)
    OVER (PARTITION BY state ORDER BY days) AS delivered_share
FROM exposed
