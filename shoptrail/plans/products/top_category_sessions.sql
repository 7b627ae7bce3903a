-- uses: top_categories
SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id, user_id) AS place,
       session_id, user_id, count(*) AS click_count
FROM user_visit_action JOIN (SELECT category_id FROM top_categories) ON category_id = click_category_id
WHERE session_id <> ''
GROUP BY category_id, session_id, user_id
QUALIFY place <= 10
