SELECT city, sex, count(*) AS user_count, count(age) AS age_count, avg(age) AS avg_age
FROM user_info
GROUP BY city, sex
