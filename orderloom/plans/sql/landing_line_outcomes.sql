-- What becomes of each line of the waiting customer files.
WITH stripped AS (
    SELECT file_name, line_no, regexp_replace(line_text, '\r$', '') AS text,
        line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
    FROM landing_lines
), unmarked AS (
    SELECT * REPLACE (if(is_header AND starts_with(text, chr(65279)), text[2:], text) AS text)
    FROM stripped
), split AS (
    SELECT *, regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*') AS is_valid,
        list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
        ) AS fields
    FROM unmarked
), judged AS (
    SELECT file_name, l.line_no, h.fields AS names,
        CASE WHEN l.text = '' THEN 'blank'
            WHEN l.text = h.text THEN 'repeated_header'
            WHEN l.is_valid AND h.is_valid AND len(l.fields) = len(h.fields) THEN 'loaded'
            ELSE 'malformed' END AS outcome,
        if(outcome = 'loaded', l.fields, NULL) AS cells
    FROM split l JOIN split h USING (file_name)
    WHERE h.is_header AND NOT l.is_header
)
SELECT file_name, line_no, outcome,
    nullif(cells[list_position(names, 'customer_id')], '') AS customer_id,
    nullif(cells[list_position(names, 'customer_unique_id')], '') AS customer_unique_id,
    nullif(cells[list_position(names, 'customer_zip_prefix')], '') AS customer_zip_prefix,
    nullif(cells[list_position(names, 'customer_city')], '') AS customer_city,
    nullif(cells[list_position(names, 'customer_state')], '') AS customer_state,
    nullif(cells[list_position(names, 'customer_segment')], '') AS customer_segment
FROM judged
