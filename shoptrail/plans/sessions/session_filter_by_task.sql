-- uses: session_actions, usable_tasks
SELECT task_id, session_id, user_id, date_diff('second', min(ts), max(ts)) AS visit_length, count(*) AS step_length
FROM usable_tasks AS task
JOIN session_actions ON action_date BETWEEN start_date AND end_date
JOIN user_info AS person USING (user_id)
WHERE (start_age IS NULL OR end_age IS NULL OR age BETWEEN TRY_CAST(start_age AS INT) AND TRY_CAST(end_age AS INT))
  AND (task.sex IS NULL OR task.sex = person.sex)
  AND (professionals IS NULL OR list_contains(professionals, nullif(professional, '')))
  AND (cities IS NULL OR list_contains(cities, nullif(city, '')))
GROUP BY task_id, session_id, user_id
HAVING bool_or(keywords IS NULL OR list_contains(keywords, nullif(search_keyword, '')))
   AND bool_or(category_ids IS NULL OR list_contains(category_ids, nullif(click_category_id, -1)::VARCHAR))
