SELECT (user_id % 16 + 16) % 16 AS shard, sum(user_rows)::BIGINT AS row_count, count(*) AS user_count,
       min(user_id) AS min_user_id, max(user_id) AS max_user_id, max(user_rows) AS top_user_rows
FROM (SELECT user_id, count(*) AS user_rows FROM user_visit_action GROUP BY user_id)
GROUP BY shard
