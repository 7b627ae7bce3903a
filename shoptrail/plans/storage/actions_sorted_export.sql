-- uses: session_actions
SELECT row_number() OVER (ORDER BY ts, session_id, user_id, page_id) AS seq_no,
       ts AS action_time, session_id, user_id, page_id
FROM session_actions
