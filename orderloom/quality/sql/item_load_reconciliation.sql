-- What became of the item rows of each export.
WITH fates AS (
    SELECT export_date, item_price + freight_cost AS worth, CASE
        WHEN rank() OVER contest > 1 OR row_number() OVER copies > 1
            THEN if(row_number() OVER copies > 1, 'repeated', 'superseded')
        WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'fact'
        ELSE 'orphan'
    END AS fate
    FROM typed_items
    WINDOW copies AS (
        PARTITION BY order_id, order_item_id, export_date, product_id, seller_id, item_price,
            freight_cost
    ), contest AS (
        PARTITION BY order_id, order_item_id
        ORDER BY export_date DESC, product_id, seller_id, item_price, freight_cost
    )
)
SELECT export_date, count(*) AS raw_rows,
    count(*) FILTER (fate = 'repeated') AS repeated_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows,
    count(*) FILTER (fate = 'orphan') AS orphan_rows,
    count(*) FILTER (fate = 'fact') AS fact_rows,
    coalesce(sum(worth) FILTER (fate = 'orphan'), 0)::DOUBLE AS orphan_value,
    coalesce(sum(worth) FILTER (fate = 'fact'), 0)::DOUBLE AS fact_value
FROM fates
GROUP BY export_date
