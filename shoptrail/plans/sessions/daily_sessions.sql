-- One row per log day and session.
-- uses: session_actions
SELECT action_date, min(ts) AS start_time, date_diff('second', min(ts), max(ts)) AS visit_length,
       count(*) AS step_length, count(*) OVER (PARTITION BY action_date) AS day_sessions
FROM session_actions
GROUP BY action_date, session_id, user_id
