-- The eight checks on every exported item row.
WITH m AS (
    SELECT count(*) AS n,
        count(*) FILTER (o.customer_id IS NULL OR i.product_id IS NULL) AS keyless,
        count(o.customer_id) - count(c.customer_id) AS strangers,
        count(i.product_id) - count(p.product_id) AS unlisted,
        count(*) FILTER (item_price < 0) AS negative,
        n - count(DISTINCT (i.order_id, order_item_id)) AS surplus,
        count(*) FILTER (item_price + freight_cost <= 0) AS worthless,
        max(year(purchased_at)) AS latest,
        count(*) FILTER (freight_cost > 5 * item_price) AS excessive
    FROM typed_items i
    LEFT JOIN silver_orders o ON o.order_id = i.order_id
    LEFT JOIN silver_customers c ON c.customer_id = o.customer_id
    LEFT JOIN current_products p ON p.product_id = i.product_id
), results (check_id, check_name, observed, threshold, passed) AS (
    SELECT 1, 'null_keys', keyless, 0::DOUBLE, keyless = 0 FROM m
    UNION ALL SELECT 2, 'orphan_customers', strangers, 0, strangers = 0 FROM m
    UNION ALL SELECT 3, 'negative_price', negative, 0, negative = 0 FROM m
    UNION ALL SELECT 4, 'duplicate_grain', surplus, 0, surplus = 0 FROM m
    UNION ALL SELECT 5, 'non_positive_value', worthless, 0, worthless = 0 FROM m
    UNION ALL SELECT 6, 'freshness', latest, 2016, coalesce(latest >= 2016, false) FROM m
    UNION ALL SELECT 7, 'orphan_products', unlisted, 0, unlisted = 0 FROM m
    UNION ALL SELECT 8, 'excessive_freight', excessive, n / 100, 100 * excessive < n FROM m
)
SELECT * FROM results
