-- Items, orders and value per day from October to December 2024.
SELECT purchase_date, partition_year_month, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, sum(total_item_value)::DOUBLE AS total_value
FROM sold_items
WHERE purchase_date BETWEEN DATE '2024-10-01' AND DATE '2024-12-31'
GROUP BY ALL
