-- uses: valid_clicks
SELECT click_date, adid, count(*) FILTER (NOT blocked) AS accepted_clicks, count(*) FILTER (blocked) AS blocked_clicks
FROM (
    SELECT *, coalesce(max(tally) OVER earlier_clicks > 20, false) AS blocked
    FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id, adid, click_date ORDER BY arrived_at, msg_id) AS tally
        FROM (SELECT DISTINCT * FROM valid_clicks)
    )
    WINDOW earlier_clicks AS (
        PARTITION BY user_id ORDER BY arrived_at, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
GROUP BY click_date, adid
