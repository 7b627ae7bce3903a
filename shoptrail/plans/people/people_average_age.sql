-- uses: people_records
SELECT count(age) AS age_count, avg(age) AS avg_age FROM people_records WHERE file_name = 'ages'
