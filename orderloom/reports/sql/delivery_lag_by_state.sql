-- Mean delivery days per customer state, taken to one place in whole-number arithmetic.
WITH summed AS (
    SELECT state, sum(delivered_at::DATE - purchase_date) AS days,
        count(delivered_at::DATE - purchase_date) AS n
    FROM sold_items JOIN dim_customer USING (customer_id)
    GROUP BY state
)
SELECT state, sign(days) * ((20 * abs(days) + n) // (2 * n)) / 10 AS avg_delivery_days,
    n AS delivered_order_count
FROM summed
WHERE n > 0
