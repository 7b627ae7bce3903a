-- uses: timed_actions, valid_clicks
SELECT user_id, click_date AS active_date FROM valid_clicks
INTERSECT
SELECT user_id, ts::DATE FROM timed_actions WHERE pay_product_ids <> ''
