-- uses: session_filter_by_task, length_buckets
SELECT task_id, measure, bucket,
       count(*) FILTER (if(measure = 'visit', visit_length, step_length) BETWEEN lowest AND highest) AS session_count,
       floor(100 * session_count / greatest(count(session_id), 1) + 0.5) / 100 AS ratio
FROM usable_tasks
JOIN length_buckets ON true
LEFT JOIN session_filter_by_task USING (task_id)
GROUP BY task_id, measure, bucket
