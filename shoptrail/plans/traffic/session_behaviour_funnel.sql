-- uses: session_actions
WITH
    started AS (SELECT session_id, user_id, min(ts)::DATE AS start_date FROM session_actions GROUP BY ALL),
    searches AS (SELECT session_id, user_id, min(ts) AS searched_at FROM session_actions WHERE is_search GROUP BY ALL),
    clicks AS (
        SELECT session_id, user_id, min(ts) AS clicked_at
        FROM session_actions JOIN searches USING (session_id, user_id)
        WHERE is_click AND ts >= searched_at
        GROUP BY ALL
    ),
    placed_orders AS (
        SELECT session_id, user_id, min(ts) AS ordered_at
        FROM session_actions JOIN clicks USING (session_id, user_id)
        WHERE is_order AND ts >= clicked_at
        GROUP BY ALL
    ),
    payments AS (
        SELECT session_id, user_id, min(ts) AS paid_at
        FROM session_actions JOIN placed_orders USING (session_id, user_id)
        WHERE is_pay AND ts >= ordered_at
        GROUP BY ALL
    )
SELECT start_date, count(*) AS session_count, count(searched_at) AS searched, count(clicked_at) AS clicked,
       count(ordered_at) AS ordered, count(paid_at) AS paid
FROM started
LEFT JOIN searches USING (session_id, user_id)
LEFT JOIN clicks USING (session_id, user_id)
LEFT JOIN placed_orders USING (session_id, user_id)
LEFT JOIN payments USING (session_id, user_id)
GROUP BY start_date
