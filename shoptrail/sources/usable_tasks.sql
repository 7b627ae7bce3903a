-- The usable tasks, with null for each unset parameter.
SELECT *
FROM (
    SELECT task_id,
           doc ->> 'startDate' AS start_date, doc ->> 'endDate' AS end_date,
           nullif(doc ->> 'startAge', '') AS start_age, nullif(doc ->> 'endAge', '') AS end_age,
           nullif(doc ->> 'sex', '') AS sex,
           string_split(nullif(doc ->> 'professionals', ''), ',') AS professionals,
           string_split(nullif(doc ->> 'cities', ''), ',') AS cities,
           string_split(nullif(doc ->> 'keywords', ''), ',') AS keywords,
           string_split(nullif(doc ->> 'categoryIds', ''), ',') AS category_ids,
           TRY_CAST(string_split(nullif(doc ->> 'targetPageFlow', ''), ',') AS BIGINT[]) AS page_flow
    FROM (
        SELECT task_id, TRY_CAST(regexp_replace(params, '([{,]\s*)(\w+)\s*:', '\1"\2":', 'g') AS JSON) AS doc
        FROM analysis_task
    )
)
WHERE TRY_CAST(start_date AS DATE)::VARCHAR = start_date AND TRY_CAST(end_date AS DATE)::VARCHAR = end_date
  AND regexp_full_match(coalesce(start_age, '0'), '\d{1,9}') AND regexp_full_match(coalesce(end_age, '0'), '\d{1,9}')
