-- Each month's figures after every export that changed them, by rebuilding the fact for each.
WITH exports AS (
    SELECT export_date AS day FROM raw_orders UNION SELECT export_date FROM raw_order_items
), orders_then AS (
    SELECT day, order_id, strftime(purchased_at, '%Y-%m') AS year_month
    FROM exports JOIN order_per_export ON export_date <= day
    QUALIFY row_number() OVER (PARTITION BY day, order_id ORDER BY export_date DESC) = 1
), items_then AS (
    SELECT day, order_id, coalesce(item_price + freight_cost, 0) AS worth
    FROM exports JOIN typed_items ON export_date <= day
    QUALIFY row_number() OVER (
        PARTITION BY day, order_id, order_item_id
        ORDER BY export_date DESC, product_id, seller_id, item_price, freight_cost
    ) = 1
), shown AS (
    SELECT year_month, day, 1 AS items, worth FROM items_then JOIN orders_then USING (day, order_id)
    UNION ALL
    SELECT year_month, unnest((SELECT list(day) FROM exports)), 0, 0
    FROM (SELECT DISTINCT year_month FROM orders_then)
), figures AS (
    SELECT year_month, day, sum(items)::BIGINT AS items, sum(worth) AS worth FROM shown GROUP BY ALL
)
SELECT year_month, day AS export_date, items - lag(items, 1, 0) OVER timeline AS item_change,
    (worth - lag(worth, 1, 0) OVER timeline)::DOUBLE AS value_change,
    items AS item_count, worth::DOUBLE AS total_value
FROM figures
WINDOW timeline AS (PARTITION BY year_month ORDER BY day)
QUALIFY item_change <> 0 OR value_change <> 0
