-- Items above the exact 95th percentile of their category, which the estimate equals in small ones.
WITH limits AS (
    SELECT english_category,
        list_sort(list(total_item_value))[(95 * count(*) + 99) // 100] AS p95
    FROM categorised_sales
    WHERE total_item_value IS NOT NULL
    GROUP BY english_category
)
SELECT order_id, english_category, s.total_item_value::DOUBLE AS total_item_value,
    p95::DOUBLE AS p95_value
FROM categorised_sales s JOIN limits USING (english_category)
WHERE s.total_item_value > p95
