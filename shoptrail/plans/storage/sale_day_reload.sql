SELECT action_date, count(*) AS row_count, count(DISTINCT nullif(session_id, '')) AS session_count,
       action_date = '2019-11-11' AS reloaded
FROM (
    SELECT * FROM user_visit_action WHERE action_date <> '2019-11-11'
    UNION ALL
    SELECT DISTINCT * FROM user_visit_action WHERE action_date = '2019-11-11'
)
GROUP BY action_date
