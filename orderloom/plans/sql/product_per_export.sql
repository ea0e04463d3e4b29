-- The winning row of each product within each export.
SELECT * FROM typed_products
QUALIFY row_number() OVER (
    PARTITION BY product_id, export_date
    ORDER BY source_category, product_name_length, product_description_length, product_photos_qty,
        product_weight_g, product_length_cm, product_height_cm, product_width_cm
) = 1
