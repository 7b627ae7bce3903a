-- uses: sales_headers, sales_lines, sales_calendar
SELECT file_name, line_id,
       CASE WHEN coalesce(raw_line, '') = '' THEN 'empty'
            WHEN len(string_split(raw_line, ',')) <> fields THEN 'field_count'
            WHEN loaded THEN 'loaded'
            ELSE 'bad_number' END AS outcome
FROM (
    SELECT 'tb_stock' AS file_name, *, 3 AS fields, line_id IN (SELECT line_id FROM sales_headers) AS loaded
    FROM tb_stock
    UNION ALL SELECT 'tb_stock_detail', *, 6, line_id IN (SELECT line_id FROM sales_lines) FROM tb_stock_detail
    UNION ALL SELECT 'tb_date', *, 10, line_id IN (SELECT line_id FROM sales_calendar) FROM tb_date
)
