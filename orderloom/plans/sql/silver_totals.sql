-- Rows, nulls and a checksum for every silver column.
SELECT table_name, column_name, sum(weight)::BIGINT AS row_count,
    row_count - count(cell) AS null_count,
    sum(CASE
        WHEN regexp_matches(column_name, '_(at|handoff|date)$') THEN NULL
        WHEN column_name ~ '.*(itude|_(g|cm|item_id|price|cost|sequential|value|score))'
            THEN abs(try_cast(cell AS DOUBLE))
        ELSE length(cell)
    END) AS value_total
FROM silver_cells
GROUP BY table_name, column_name
