-- uses: timed_actions
SELECT strftime(min(ts), '%Y%m%d%H%M') AS minute_key, strftime(min(ts), '%Y-%m-%d_%H') AS date_hour_key,
       strftime(min(ts), '%Y%m%d') AS date_key, strftime(min(ts), '%H') AS hour_text,
       strftime(min(ts)::DATE - 1, '%Y-%m-%d') AS previous_date, min(ts)::VARCHAR AS first_time,
       count(*) AS action_count
FROM timed_actions
GROUP BY strftime(ts, '%Y%m%d%H%M')
