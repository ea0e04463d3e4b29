-- The exact percentiles per category and month, which the estimates equal in small groups.
WITH sorted AS (
    SELECT english_category, year_month, count(*) AS item_count,
        list_sort(list(total_item_value::DOUBLE)) AS amounts
    FROM categorised_sales
    WHERE total_item_value IS NOT NULL AND year_month IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts), amounts[(50 * item_count + 99) // 100] AS p50_value,
    amounts[(95 * item_count + 99) // 100] AS p95_value,
    amounts[(99 * item_count + 99) // 100] AS p99_value
FROM sorted
