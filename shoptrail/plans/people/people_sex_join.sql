-- uses: people_records
SELECT name, ages.age, sexes.sex
FROM people_records AS ages JOIN people_records AS sexes USING (name)
WHERE ages.file_name = 'ages' AND sexes.file_name = 'sexes'
