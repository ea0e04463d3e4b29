-- Per dimension and month, the sold items whose member was unknown on 2024-01-01 and still is.
WITH arrivals AS (
    SELECT 'customer' AS dimension, customer_id AS id, min(export_date) AS arrived
    FROM raw_customers GROUP BY ALL
    UNION ALL SELECT 'seller', seller_id, min(export_date) FROM raw_sellers GROUP BY ALL
    UNION ALL SELECT 'product', product_id, min(export_date) FROM raw_products GROUP BY ALL
), mentions AS (
    SELECT partition_year_month, unnest(['customer', 'seller', 'product']) AS dimension,
        unnest([customer_id, seller_id, product_id]) AS id
    FROM exact_sales
)
SELECT dimension, partition_year_month, count(*) AS item_count,
    count(*) FILTER (arrived IS NULL OR arrived > DATE '2024-01-01') AS unknown_before,
    count(*) FILTER (arrived IS NULL) AS unknown_after,
    count(DISTINCT id) FILTER (arrived > DATE '2024-01-01') AS repaired_ids
FROM mentions LEFT JOIN arrivals USING (dimension, id)
GROUP BY ALL
