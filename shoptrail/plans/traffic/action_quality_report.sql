-- uses: timed_actions
SELECT action_date, count(*) AS row_count, count(*) - count(DISTINCT logged) AS repeated_rows,
       count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
       count(*) - (SELECT count(*) FROM timed_actions WHERE action_date = logged.action_date) AS bad_time,
       (SELECT count(*) FROM timed_actions WHERE action_date = logged.action_date AND action_time[:10] < action_date)
           AS late_rows,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
       count(*) FILTER (click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info))
           AS unknown_product,
       count(*) FILTER (city_id NOT IN (SELECT city_id FROM city_area)) AS unknown_city
FROM user_visit_action AS logged
GROUP BY action_date
