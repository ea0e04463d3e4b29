-- What the quality gate does with each month of the sales fact.
WITH judged AS (
    SELECT *, coalesce(item_price < 0 OR total_item_value <= 0, false) AS is_faulty FROM sold_items
), months AS (
    SELECT partition_year_month, count(*) AS candidate_rows,
        count(*) FILTER (is_faulty) AS quarantined_rows,
        count(*) FILTER (NOT is_faulty AND freight_cost > 5 * item_price) AS excessive_freight_rows,
        count(*) FILTER (NOT is_faulty) AS remaining
    FROM judged
    GROUP BY ALL
)
SELECT * EXCLUDE (remaining),
    partition_year_month IS NOT NULL AND 100 * excessive_freight_rows < remaining AS published,
    if(published, 0, remaining) AS held_rows, if(published, remaining, 0) AS published_rows
FROM months
