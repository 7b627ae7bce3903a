-- uses: profile_records
SELECT msg_id,
       TRY_CAST(regexp_extract([f[2] FOR f IN fields IF f[1] = 'age'][1], '^\d{1,9}$') AS INT) AS age,
       [f[2] FOR f IN fields IF f[1] = 'professional'][1] AS professional,
       [f[2] FOR f IN fields IF f[1] = 'sex'][1] AS sex,
       [f[2] FOR f IN fields IF f[1] = 'city'][1] AS city,
       nullif(regexp_extract([f[2] FOR f IN fields IF f[1] = 'searchKeywords'][1], '(?s)^,?(.*?),?$', 1), '')
           AS search_keywords,
       nullif(regexp_extract([f[2] FOR f IN fields IF f[1] = 'clickCategoryIds'][1], '(?s)^,?(.*?),?$', 1), '')
           AS click_category_ids
FROM profile_records
