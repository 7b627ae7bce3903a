-- uses: whole_sessions
SELECT row_number() OVER (ORDER BY step_length DESC, visit_length DESC, session_id, user_id) AS place,
       session_id, user_id, step_length, visit_length
FROM whole_sessions
QUALIFY place <= 20
