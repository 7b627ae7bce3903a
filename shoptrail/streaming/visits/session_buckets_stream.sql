-- uses: whole_sessions, length_buckets
SELECT measure, bucket, count(*) AS session_count
FROM whole_sessions JOIN length_buckets ON if(measure = 'visit', visit_length, step_length) BETWEEN lowest AND highest
GROUP BY ALL
