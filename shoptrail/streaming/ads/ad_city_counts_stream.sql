-- uses: valid_clicks
SELECT click_date, coalesce(nullif(province, ''), 'unknown') AS province, coalesce(nullif(city, ''), 'unknown') AS city,
       adid, count(*) AS click_count
FROM valid_clicks
GROUP BY ALL
