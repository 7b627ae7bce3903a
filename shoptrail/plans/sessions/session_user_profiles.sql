-- uses: whole_sessions
SELECT session_id, user_id,
       coalesce(array_to_string(search_keywords, '|'), '') AS search_keywords,
       coalesce(array_to_string(click_category_ids, '|'), '') AS click_category_ids,
       visit_length, step_length, start_time, age, professional, sex, city
FROM whole_sessions LEFT JOIN user_info USING (user_id)
