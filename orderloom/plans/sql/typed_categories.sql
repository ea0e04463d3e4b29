-- Every exported translation row, trimmed.
SELECT trim(source_category, ' ') AS source_category,
    trim(normalised_english_category, ' ') AS normalised_english_category,
    trim(category_family, ' ') AS category_family, export_date
FROM raw_category_translation
