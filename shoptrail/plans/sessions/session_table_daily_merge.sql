-- uses: whole_sessions
SELECT * EXCLUDE (search_keywords, click_category_ids) FROM whole_sessions
