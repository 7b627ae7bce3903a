-- The well-formed calendar lines.
SELECT line_id, f[1] AS dateid, TRY_CAST(f[3] AS INT) AS theyear, TRY_CAST(f[8] AS INT) AS quarter,
       TRY_CAST(f[2:] AS INT[]) AS numbers
FROM (SELECT line_id, string_split(raw_line, ',') AS f FROM tb_date)
WHERE len(f) = 10 AND list_bool_and([regexp_full_match(n, ' *-?\d{1,9} *') FOR n IN f[2:]])
