-- Every line of the people files; doc is null unless the line is a JSON object.
SELECT line_id, file_name, doc,
       CASE WHEN json_type(doc, '$.name') = 'VARCHAR' THEN doc ->> '$.name' END AS name,
       TRY_CAST(regexp_extract((doc -> '$.age')::VARCHAR, '^-?\d{1,18}$') AS BIGINT) AS age,
       TRY_CAST(regexp_extract((doc -> '$.sex')::VARCHAR, '^-?\d{1,18}$') AS BIGINT) AS sex
FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN TRY_CAST(raw_line AS JSON) END AS doc
    FROM people_json
)
