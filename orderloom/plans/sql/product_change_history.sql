-- The periods in which a product's category and measures stayed the same.
WITH states AS (
    SELECT *, (source_category, product_weight_g, product_length_cm, product_height_cm,
        product_width_cm) AS tracked
    FROM product_per_export
    WHERE product_id IS NOT NULL
), starts AS (
    SELECT * FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY product_id ORDER BY export_date)
)
SELECT product_id, (row_number() OVER timeline)::INTEGER AS version_no, source_category,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    export_date AS valid_from, lead(export_date) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY product_id ORDER BY export_date)
