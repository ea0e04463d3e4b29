-- Sales by family, category and month, with subtotals.
SELECT CASE grouping(category_family, english_category, year_month)
        WHEN 0 THEN 'month' WHEN 1 THEN 'category' WHEN 3 THEN 'family' ELSE 'total'
    END AS rollup_level,
    category_family, english_category, year_month, count(*) AS item_count,
    count(DISTINCT order_id) AS order_count, sum(item_price)::DOUBLE AS revenue,
    sum(freight_cost)::DOUBLE AS freight
FROM categorised_sales
GROUP BY ROLLUP (category_family, english_category, year_month)
HAVING count(*) > 0
