-- uses: default_task_sessions
SELECT strftime(start_time, '%Y-%m-%d_%H') AS date_hour, count(*) AS session_count,
       (sum(count(*)) OVER (PARTITION BY start_time::DATE))::BIGINT AS day_sessions
FROM default_task_sessions
GROUP BY date_hour, start_time::DATE
