-- uses: sales_headers, sales_calendar
SELECT strftime(d, '%Y-%-m-%-d') AS dateid, year(d) * 100 + month(d) AS years, year(d) AS theyear, month(d) AS month,
       day(d) AS day, isodow(d) AS weekday, week(d) AS week, quarter(d) AS quarter,
       least((day(d) + 9) // 10, 3) AS period, least((day(d) + 14) // 15, 2) AS halfmonth
FROM (
    SELECT unnest(generate_series(min(TRY_CAST(dateid AS DATE)), max(TRY_CAST(dateid AS DATE)), INTERVAL 1 DAY)) AS d
    FROM sales_headers
    WHERE regexp_full_match(dateid, '\d{4}-\d\d?-\d\d?') AND dateid NOT LIKE '0000%'
)
WHERE strftime(d, '%Y-%-m-%-d') NOT IN (SELECT dateid FROM sales_calendar)
