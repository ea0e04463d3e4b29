-- The five products with the most revenue in each category and month.
SELECT english_category, year_month,
    (row_number() OVER (
        PARTITION BY english_category, year_month ORDER BY sum(item_price) DESC, product_id
    ))::INTEGER AS revenue_rank,
    product_id, sum(item_price)::DOUBLE AS revenue, count(*) AS item_count
FROM categorised_sales
WHERE year_month IS NOT NULL AND item_price IS NOT NULL
GROUP BY english_category, year_month, product_id
QUALIFY revenue_rank <= 5
