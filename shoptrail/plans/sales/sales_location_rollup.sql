-- uses: joined_sales
SELECT locationid, theyear, quarter, count(DISTINCT ordernumber) AS order_count, sum(amount) AS total_amount,
       coalesce(sum(amount) FILTER (qty < 0), 0) AS returned_amount
FROM joined_sales
GROUP BY ROLLUP (locationid, theyear, quarter)
HAVING count(*) > 0
