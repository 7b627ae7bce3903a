-- uses: timed_actions
WITH cohorts AS (
    SELECT user_id, min(ts::DATE) AS cohort_date, count(*) OVER (PARTITION BY min(ts::DATE)) AS cohort_size
    FROM timed_actions
    GROUP BY user_id
)
SELECT cohort_date, (ts::DATE - cohort_date)::INT AS day_offset, cohort_size, count(DISTINCT user_id) AS active_users,
       active_users / cohort_size AS retention_rate
FROM timed_actions JOIN cohorts USING (user_id)
GROUP BY 1, 2, 3
