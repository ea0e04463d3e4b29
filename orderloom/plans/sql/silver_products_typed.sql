-- Every exported product row, typed.
SELECT * EXCLUDE (export_date) FROM typed_products
