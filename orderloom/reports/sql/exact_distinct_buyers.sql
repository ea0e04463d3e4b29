-- The buyers of each category family per month and trailing year, counted exactly.
WITH bought AS (
    SELECT category_family, year_month, date_trunc('month', purchased_at) AS month,
        customer_unique_id AS buyer
    FROM categorised_sales JOIN silver_customers USING (customer_id)
    WHERE purchased_at IS NOT NULL AND customer_unique_id IS NOT NULL
), monthly AS (
    SELECT category_family, year_month, month, count(*) AS item_count,
        count(DISTINCT buyer) AS month_buyers
    FROM bought
    GROUP BY ALL
)
SELECT category_family, m.year_month, item_count, month_buyers,
    count(DISTINCT buyer) AS trailing_buyers
FROM monthly m JOIN bought b USING (category_family)
WHERE date_diff('month', b.month, m.month) BETWEEN 0 AND 11
GROUP BY ALL
