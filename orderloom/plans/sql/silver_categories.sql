-- Each source category's current translation.
SELECT * EXCLUDE (export_date) FROM typed_categories
QUALIFY row_number() OVER (
    PARTITION BY source_category
    ORDER BY export_date DESC, normalised_english_category, category_family
) = 1
