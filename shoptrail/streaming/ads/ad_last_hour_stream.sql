-- uses: valid_clicks
SELECT adid, strftime(click_time, '%Y%m%d%H%M') AS minute_key, count(*) AS click_count
FROM valid_clicks
WHERE date_diff('minute', click_time, (SELECT max(arrived_at) FROM ad_click_log)) BETWEEN 0 AND 59
GROUP BY ALL
