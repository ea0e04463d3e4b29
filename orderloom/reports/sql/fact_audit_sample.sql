-- The twenty items with the smallest draws in each month and category family.
SELECT order_id, order_item_id, partition_year_month AS year_month, category_family,
    total_item_value::DOUBLE AS total_item_value,
    count(*) OVER (PARTITION BY partition_year_month, category_family) AS stratum_rows
FROM sold_items LEFT JOIN dim_product USING (product_id)
QUALIFY row_number() OVER (
    PARTITION BY partition_year_month, category_family
    ORDER BY md5(concat(order_id, ':', order_item_id)), order_id, order_item_id
) <= 20
