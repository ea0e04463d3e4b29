-- Each product's current version with its English category and family.
SELECT product_id, p.source_category,
    coalesce(normalised_english_category, p.source_category) AS english_category,
    coalesce(category_family, 'Unassigned') AS category_family,
    product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM current_products p LEFT JOIN silver_categories USING (source_category)
