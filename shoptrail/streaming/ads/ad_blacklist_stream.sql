-- uses: valid_clicks
SELECT DISTINCT user_id FROM valid_clicks GROUP BY user_id, adid, click_date HAVING count(*) > 20
