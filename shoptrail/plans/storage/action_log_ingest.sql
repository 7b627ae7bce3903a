-- uses: listed_actions, timed_actions
SELECT ts::DATE AS action_day, user_id, session_id, page_id, ts AS action_time,
       nullif(search_keyword, '') AS search_keyword,
       nullif(click_category_id, -1) AS click_category_id, nullif(click_product_id, -1) AS click_product_id,
       order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, nullif(city_id, -1) AS city_id
FROM listed_actions JOIN (SELECT DISTINCT action_time, ts FROM timed_actions) USING (action_time)
WHERE session_id <> ''
