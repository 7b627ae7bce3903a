-- One row per session, over all log days.
-- uses: session_actions
SELECT session_id, user_id,
       coalesce(list_sort(list(DISTINCT search_keyword) FILTER (is_search)), []) AS search_keywords,
       coalesce(list_sort(list(DISTINCT click_category_id) FILTER (click_category_id <> -1)), []) AS click_category_ids,
       min(ts) AS start_time, max(ts) AS end_time, date_diff('second', min(ts), max(ts)) AS visit_length,
       count(*) AS step_length, count(DISTINCT action_date) AS log_days
FROM session_actions
GROUP BY session_id, user_id
