-- uses: daily_sessions
SELECT action_date, measure, tag, count(*) AS session_count, floor(100 * count(*) / day_sessions + 0.5) / 100 AS ratio
FROM daily_sessions
JOIN (VALUES
    ('visit', '0s', 0, 0), ('visit', '1s~3s', 1, 3), ('visit', '4s~6s', 4, 6), ('visit', '7s~9s', 7, 9),
    ('visit', '10s~30s', 10, 29), ('visit', '30s~60s', 30, 59), ('visit', '1m~3m', 60, 179),
    ('visit', '3m~10m', 180, 599), ('visit', '10m~30m', 600, 1799), ('visit', '30m以上', 1800, 1e18),
    ('step', '1~3', 1, 3), ('step', '4~6', 4, 6), ('step', '7~9', 7, 9), ('step', '10~30', 10, 29),
    ('step', '30~60', 30, 59), ('step', '60以上', 60, 1e18)
) AS tags(measure, tag, lowest, highest) ON if(measure = 'visit', visit_length, step_length) BETWEEN lowest AND highest
GROUP BY action_date, measure, tag, day_sessions
