SELECT arrival_hour, CASE sign(delay) WHEN 1 THEN 'before' WHEN -1 THEN 'after' ELSE 'same' END AS timing,
       count(*) AS click_count, min(delay) AS min_delay, max(delay) AS max_delay, sum(delay)::BIGINT AS total_delay
FROM (
    SELECT date_trunc('hour', arrived_at) AS arrival_hour,
           epoch(date_trunc('second', arrived_at))::BIGINT - click_ms // 1000 AS delay
    FROM ad_click_log
    WHERE click_ms >= epoch_ms(TIMESTAMP '2000-01-01') AND click_ms < epoch_ms(TIMESTAMP '2100-01-01')
)
GROUP BY ALL
