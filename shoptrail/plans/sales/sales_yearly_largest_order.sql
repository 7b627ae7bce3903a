-- uses: joined_sales
SELECT theyear, ordernumber, sum(amount) AS order_amount
FROM joined_sales
GROUP BY theyear, ordernumber
QUALIFY order_amount = max(order_amount) OVER (PARTITION BY theyear)
