-- uses: timed_actions, valid_clicks
SELECT 'site' AS channel, user_id, click_product_id AS target_id, ts AS click_time
FROM timed_actions
WHERE click_product_id <> -1
UNION ALL
SELECT 'ad', user_id, adid, date_trunc('second', click_time) FROM valid_clicks
