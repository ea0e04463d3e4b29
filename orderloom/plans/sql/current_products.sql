-- Each product's current row, and the date of its first export.
SELECT *, min(export_date) OVER product AS first_export
FROM product_per_export
WINDOW product AS (PARTITION BY product_id)
QUALIFY export_date = max(export_date) OVER product
