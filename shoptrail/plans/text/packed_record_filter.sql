-- uses: packed_record_fields
SELECT msg_id, coalesce(age BETWEEN 20 AND 50, false) AS age_ok,
       coalesce(list_has_any(string_split(click_category_ids, ','), ['0', '11', '37']), false) AS category_ok,
       coalesce(sex = 'female', false) AS sex_ok, true AS city_ok, age_ok AND category_ok AND sex_ok AS accepted
FROM packed_record_fields
