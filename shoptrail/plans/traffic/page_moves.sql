-- Each action's move to the next one of its session.
-- uses: session_actions
SELECT page_id AS from_page, lead(page_id) OVER visit AS to_page,
       date_diff('second', ts, lead(ts) OVER visit) AS seconds
FROM session_actions
WINDOW visit AS (PARTITION BY session_id, user_id ORDER BY ts, page_id)
