-- Raw values that are not blank and cannot be read as their column's type.
SELECT dataset, column_name, raw_value, count(*) AS failure_count,
    min(export_date) AS first_export, max(export_date) AS last_export
FROM raw_cells
WHERE trim(raw_value, ' ') <> '' AND CASE
    WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN as_time(raw_value) IS NULL
    WHEN regexp_matches(column_name, '_(price|cost|value)$') THEN as_money(raw_value) IS NULL
    WHEN regexp_matches(column_name, '_(g|cm|lat|lng)$') THEN as_number(raw_value) IS NULL
    WHEN regexp_matches(column_name, '_(item_id|sequential|score|lenght|qty)$')
        THEN as_int(raw_value) IS NULL
END
GROUP BY ALL
