-- uses: session_actions
SELECT user_id, count(DISTINCT session_id) AS session_count, count(DISTINCT ts::DATE) AS active_days,
       count(*) FILTER (is_search) AS search_count, count(*) FILTER (is_click) AS click_count,
       count(*) FILTER (is_order) AS order_count, count(*) FILTER (is_pay) AS pay_count,
       top_category_id, max(ts) AS last_time
FROM user_info
LEFT JOIN session_actions USING (user_id)
LEFT JOIN (
    SELECT user_id, click_category_id AS top_category_id
    FROM session_actions
    WHERE click_category_id <> -1
    GROUP BY user_id, click_category_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, click_category_id) = 1
) USING (user_id)
GROUP BY user_id, top_category_id
