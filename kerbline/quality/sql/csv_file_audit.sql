WITH expected AS (
    SELECT
        table_name || '.csv' AS file_name,
        string_agg(column_name, ',' ORDER BY ordinal_position) AS header_line,
        count(*) AS width
    FROM information_schema.columns
    WHERE table_name IN ('rental_transactions', 'locations', 'vehicles', 'users')
    GROUP BY table_name
),
checked AS (
    SELECT *, NOT is_header AND NOT is_blank AS is_data
    FROM delivered_lines JOIN expected USING (file_name)
)
SELECT
    file_path,
    bool_or(is_header AND line_text = header_line) AS header_ok,
    count(*) FILTER (is_data) AS data_lines,
    count(*) FILTER (is_blank AND NOT is_header) AS blank_lines,
    count(*) FILTER (is_data AND len(fields) < width) AS short_lines,
    count(*) FILTER (is_data AND len(fields) > width) AS long_lines,
    count(*) FILTER (is_data) - count(DISTINCT line_text) FILTER (is_data) AS repeated_lines
FROM checked
GROUP BY file_path
