-- uses: valid_clicks, timed_actions
SELECT msg_id, adid, user_id, min(ts) AS first_pay_time
FROM valid_clicks JOIN timed_actions USING (user_id)
WHERE pay_product_ids <> '' AND ts BETWEEN click_time AND click_time + INTERVAL 3600 SECOND
GROUP BY ALL
