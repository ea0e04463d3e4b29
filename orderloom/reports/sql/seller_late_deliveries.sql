-- The late percentage per seller and category, taken to two places in whole-number arithmetic.
WITH counted AS (
    SELECT seller_id, english_category, count(delivered_at > est_delivery_date) AS total_orders,
        count(*) FILTER (delivered_at > est_delivery_date) AS late_orders
    FROM categorised_sales SEMI JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
SELECT *,
    ((20000 * late_orders + total_orders) // (2 * total_orders)) / 100 AS late_delivery_rate_pct
FROM counted
WHERE total_orders > 5
