-- uses: default_task_actions
SELECT page AS from_page, page + 1 AS to_page, count(page_id) AS from_views,
       count(*) FILTER (next_page = page + 1) AS jump_count, jump_count / nullif(from_views, 0) AS conversion_rate
FROM range(1, 7) AS flow(page)
LEFT JOIN (
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id, user_id ORDER BY ts, page_id) AS next_page
    FROM default_task_actions
) ON page_id = page
GROUP BY page
