-- uses: session_actions
SELECT keyword, search_count, count(*) FILTER (is_click) AS click_count, count(*) FILTER (is_order) AS order_count,
       count(*) FILTER (is_pay) AS pay_count
FROM (SELECT search_keyword AS keyword, count(*) AS search_count FROM session_actions WHERE is_search GROUP BY ALL)
LEFT JOIN (
    SELECT keyword, is_click, is_order, is_pay
    FROM session_actions
    ASOF JOIN (
        SELECT session_id, user_id, ts, max(search_keyword) AS keyword FROM session_actions WHERE is_search GROUP BY ALL
    ) USING (session_id, user_id, ts)
) USING (keyword)
GROUP BY keyword, search_count
