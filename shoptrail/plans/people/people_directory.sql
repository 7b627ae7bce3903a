-- uses: people_records
SELECT name,
       count(*) FILTER (file_name = 'ages') AS age_records,
       count(*) FILTER (file_name = 'sexes') AS sex_records,
       avg(age) FILTER (file_name = 'ages') AS avg_age,
       CASE WHEN count(DISTINCT sex) FILTER (file_name = 'sexes') = 1
            THEN max(sex) FILTER (file_name = 'sexes') END AS sex
FROM people_records
WHERE doc IS NOT NULL AND file_name IN ('ages', 'sexes')
GROUP BY name
