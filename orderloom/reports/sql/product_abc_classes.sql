-- Products ranked by revenue and classed by the share of those before them.
WITH earned AS (
    SELECT product_id, sum(item_price) AS amount FROM sold_items
    WHERE product_id IS NOT NULL AND item_price > 0
    GROUP BY product_id
), ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(amount) OVER best_first AS reached,
        sum(amount) OVER () AS total
    FROM earned
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS revenue, revenue_rank,
    reached::DOUBLE / total::DOUBLE AS cumulative_share,
    CASE WHEN 5 * (reached - amount) < 4 * total THEN 'A'
        WHEN 20 * (reached - amount) < 19 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
