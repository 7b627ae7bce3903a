-- uses: valid_clicks
SELECT DISTINCT msg_id, click_date, click_time, province, city, user_id, adid FROM valid_clicks
