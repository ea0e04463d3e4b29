-- Each seller's late orders against the late rate of all orders to the same state and month.
WITH judged AS (
    SELECT DISTINCT seller_id, order_id, state, partition_year_month,
        (delivered_at > est_delivery_date)::INTEGER AS late
    FROM sold_items LEFT JOIN dim_customer USING (customer_id)
    WHERE seller_id IS NOT NULL AND late IS NOT NULL
), rated AS (
    SELECT *, avg(late) OVER (PARTITION BY state, partition_year_month) AS rate FROM judged
)
SELECT seller_id, count(*) AS judged_orders, sum(late)::BIGINT AS late_orders,
    sum(rate) AS expected_late,
    sum(late - rate) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM rated
GROUP BY seller_id
