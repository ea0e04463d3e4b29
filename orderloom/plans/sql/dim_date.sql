-- Every day from the first to the last purchase of an item.
WITH days AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS day
    FROM sold_items
)
SELECT strftime(day, '%Y%m%d')::INTEGER AS date_sk, day::DATE AS date FROM days
