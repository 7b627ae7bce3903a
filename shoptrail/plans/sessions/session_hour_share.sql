-- uses: daily_sessions
SELECT action_date, hour(start_time) AS start_hour, count(*) AS session_count,
       floor(100 * count(*) / day_sessions + 0.5) / 100 AS hour_ratio
FROM daily_sessions
GROUP BY action_date, start_hour, day_sessions
