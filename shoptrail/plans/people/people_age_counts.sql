-- uses: people_records
SELECT age, count(*) AS people_count FROM people_records WHERE file_name = 'ages' AND doc IS NOT NULL GROUP BY age
