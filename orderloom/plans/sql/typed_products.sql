-- Every exported product row, typed.
SELECT product_id, trim(product_category_name, ' ') AS source_category,
    as_int(product_name_lenght) AS product_name_length,
    as_int(product_description_lenght) AS product_description_length,
    as_int(product_photos_qty) AS product_photos_qty,
    as_number(product_weight_g) AS product_weight_g,
    as_number(product_length_cm) AS product_length_cm,
    as_number(product_height_cm) AS product_height_cm,
    as_number(product_width_cm) AS product_width_cm,
    export_date
FROM raw_products
