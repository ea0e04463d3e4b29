-- The profile of every raw column in every export, with the distinct values counted exactly.
SELECT dataset, export_date, column_name, count(*) AS row_count,
    count(*) - count(raw_value) AS null_count,
    count(*) FILTER (trim(raw_value, ' ') = '') AS blank_count,
    max(length(raw_value))::INTEGER AS max_length, count(DISTINCT raw_value) AS distinct_estimate
FROM raw_cells
GROUP BY ALL
