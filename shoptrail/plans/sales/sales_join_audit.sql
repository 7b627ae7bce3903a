-- uses: sales_headers, sales_lines, sales_calendar
SELECT ordernumber,
       CASE WHEN header_count = 0 THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN header_count > 1 THEN 'many_headers' WHEN calendar_matches = 0 THEN 'no_calendar_day'
            WHEN calendar_matches > 1 THEN 'many_calendar_days' END AS issue,
       header_count, line_count, calendar_matches, line_amount
FROM (
    SELECT ordernumber, count(*) FILTER (kind = 'header') AS header_count,
           count(*) FILTER (kind = 'line') AS line_count,
           count(*) FILTER (kind = 'day') AS calendar_matches, sum(amount) AS line_amount
    FROM (
        SELECT ordernumber, 'line' AS kind, amount FROM sales_lines
        UNION ALL SELECT ordernumber, 'header', 0 FROM sales_headers
        UNION ALL SELECT ordernumber, 'day', 0 FROM sales_headers JOIN sales_calendar USING (dateid)
    )
    GROUP BY ordernumber
)
WHERE issue IS NOT NULL
