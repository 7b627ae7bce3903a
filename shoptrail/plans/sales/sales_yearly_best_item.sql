-- uses: joined_sales
SELECT theyear, itemid, sum(qty)::BIGINT AS total_qty
FROM joined_sales
GROUP BY theyear, itemid
QUALIFY total_qty = max(total_qty) OVER (PARTITION BY theyear)
