-- The actions with a valid time, as ts.
SELECT *, CAST(action_time AS TIMESTAMP) AS ts
FROM user_visit_action
WHERE regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
  AND action_time NOT LIKE '0000%'
  AND TRY_CAST(action_time AS TIMESTAMP) IS NOT NULL
