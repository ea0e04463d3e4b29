-- Products with their English category, family and measures.
SELECT * EXCLUDE (source_category) FROM silver_products
