-- The November actions of the default task's sessions.
-- uses: session_actions, default_task_sessions
SELECT *
FROM session_actions SEMI JOIN default_task_sessions USING (session_id, user_id)
WHERE action_date BETWEEN '2019-11-01' AND '2019-11-30'
