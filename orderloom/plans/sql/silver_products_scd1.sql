-- The product table after a first load up to 2024-01-01 and an upsert of the later rows.
WITH early_categories AS (
    SELECT * EXCLUDE (export_date) FROM typed_categories
    WHERE export_date <= DATE '2024-01-01'
    QUALIFY row_number() OVER (
        PARTITION BY source_category
        ORDER BY export_date DESC, normalised_english_category, category_family
    ) = 1
), translations AS (
    SELECT *, false AS is_upserted FROM early_categories
    UNION ALL SELECT *, true FROM silver_categories
), loaded AS (
    SELECT *, export_date > DATE '2024-01-01' AS is_upserted FROM current_products
)
SELECT product_id, source_category,
    coalesce(normalised_english_category, source_category) AS english_category,
    coalesce(category_family, 'Unassigned') AS category_family,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm,
    CASE WHEN NOT is_upserted THEN 'kept'
        WHEN first_export > DATE '2024-01-01' THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM loaded LEFT JOIN translations USING (source_category, is_upserted)
