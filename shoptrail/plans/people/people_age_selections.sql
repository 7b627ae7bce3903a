-- uses: people_records
SELECT selection, line_id, name, age, age + 10 AS age2
FROM people_records
JOIN (VALUES ('all'), ('over_19'), ('is_13')) AS selections(selection)
  ON CASE selection WHEN 'over_19' THEN age > 19 WHEN 'is_13' THEN age = 13 ELSE true END
WHERE file_name = 'ages' AND doc IS NOT NULL
