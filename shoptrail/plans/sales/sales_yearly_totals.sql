-- uses: joined_sales
SELECT theyear, count(*) AS line_count, count(DISTINCT ordernumber) AS order_count, sum(amount) AS total_amount
FROM joined_sales
GROUP BY theyear
