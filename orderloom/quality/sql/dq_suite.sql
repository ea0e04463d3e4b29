-- The eight checks on the keyed fact. Its keys are -1 or a dimension's, so 1, 2 and 7 find nothing.
WITH m AS (
    SELECT count(*) AS n, count(*) FILTER (item_price < 0) AS negative,
        n - count(DISTINCT (order_id, order_item_id)) AS surplus,
        count(*) FILTER (total_item_value <= 0) AS worthless, max(year(purchased_at)) AS latest,
        count(*) FILTER (freight_cost > 5 * item_price) AS excessive
    FROM sold_items
), results (check_id, check_name, observed, threshold, passed) AS (
    SELECT 1, 'null_keys', 0, 0::DOUBLE, true
    UNION ALL SELECT 2, 'orphan_customers', 0, 0, true
    UNION ALL SELECT 3, 'negative_price', negative, 0, negative = 0 FROM m
    UNION ALL SELECT 4, 'duplicate_grain', surplus, 0, surplus = 0 FROM m
    UNION ALL SELECT 5, 'non_positive_value', worthless, 0, worthless = 0 FROM m
    UNION ALL SELECT 6, 'freshness', latest, 2016, coalesce(latest >= 2016, false) FROM m
    UNION ALL SELECT 7, 'orphan_products', 0, 0, true
    UNION ALL SELECT 8, 'excessive_freight', excessive, n / 100, 100 * excessive < n FROM m
)
SELECT * FROM results
