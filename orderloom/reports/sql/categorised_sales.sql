-- Sold items of known products, with their category and family.
SELECT s.*, partition_year_month AS year_month, english_category, category_family
FROM sold_items s JOIN dim_product USING (product_id)
