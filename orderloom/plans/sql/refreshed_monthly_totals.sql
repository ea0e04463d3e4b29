-- Monthly totals of the whole sales fact, next to its item counts after the export of 2024-10-01.
WITH orders_then AS (
    SELECT * FROM typed_orders
    WHERE export_date <= DATE '2024-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY export_date DESC, customer_id, order_status, purchased_at
    ) = 1
), items_then AS (
    SELECT DISTINCT order_id, order_item_id FROM typed_items WHERE export_date <= DATE '2024-10-01'
), both_facts AS (
    SELECT strftime(purchased_at, '%Y-%m') AS partition_year_month, false AS is_final
    FROM items_then JOIN orders_then USING (order_id)
    UNION ALL BY NAME
    SELECT *, true AS is_final FROM exact_sales
)
SELECT partition_year_month, count(*) FILTER (NOT is_final) AS items_before,
    count(*) FILTER (is_final) AS item_count, count(delivered_at) AS delivered_items,
    count(*) FILTER (review_score > 0) AS reviewed_items, count(total_payment_value) AS paid_items,
    sum(total_item_value)::DOUBLE AS total_value
FROM both_facts
GROUP BY ALL
