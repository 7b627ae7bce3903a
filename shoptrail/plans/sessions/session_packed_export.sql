-- uses: whole_sessions
SELECT session_id, user_id,
       concat('sessionid=', session_id, '|searchKeywords=', array_to_string(search_keywords, ','),
              '|clickCategoryIds=', array_to_string(click_category_ids, ','), '|visitLength=', visit_length,
              '|stepLength=', step_length, '|startTime=', start_time, '|age=', age,
              '|professional=', professional, '|sex=', sex, '|city=', city, '|') AS packed
FROM whole_sessions JOIN user_info USING (user_id)
