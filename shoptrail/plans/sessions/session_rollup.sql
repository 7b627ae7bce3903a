-- uses: whole_sessions
SELECT * EXCLUDE (end_time, log_days) FROM whole_sessions
