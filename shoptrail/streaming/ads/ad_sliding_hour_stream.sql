-- uses: valid_clicks
SELECT adid, window_end, count(*) AS click_count
FROM (
    SELECT adid, date_trunc('minute', click_time) + to_minutes(unnest(range(1, 61))) AS window_end
    FROM valid_clicks
    WHERE arrived_at <= click_time + INTERVAL 10 MINUTE
)
GROUP BY ALL
