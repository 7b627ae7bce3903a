-- uses: timed_actions
SELECT user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS step_length
FROM (
    SELECT user_id, ts, count(*) FILTER (pause >= 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM (
        SELECT user_id, ts, date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS pause
        FROM timed_actions
    )
)
GROUP BY user_id, visit
