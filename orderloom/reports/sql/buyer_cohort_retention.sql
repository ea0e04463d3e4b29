-- How many buyers of each first-purchase month order in each later month.
WITH placed AS (
    SELECT customer_unique_id AS buyer, date_trunc('month', purchased_at) AS month,
        min(month) OVER (PARTITION BY buyer) AS cohort
    FROM silver_orders JOIN silver_customers USING (customer_id)
    WHERE order_id IS NOT NULL AND purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort, count(DISTINCT buyer) AS cohort_size FROM placed GROUP BY cohort
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INTEGER AS months_since, cohort_size,
    count(DISTINCT buyer) AS active_buyers, count(*) AS order_count,
    active_buyers / cohort_size AS retention
FROM placed JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
