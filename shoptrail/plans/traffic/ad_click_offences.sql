-- uses: valid_clicks
SELECT user_id, adid, click_date, count(*) AS click_count, min(click_time) AS first_click, max(click_time) AS last_click
FROM valid_clicks
GROUP BY ALL
HAVING count(*) > 20
