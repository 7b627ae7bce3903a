-- uses: sales_lines
SELECT ordernumber, qty < 0 AS is_return, list(itemid ORDER BY rownum, line_id) AS itemids,
       sum(qty)::BIGINT AS total_qty, sum(amount) AS total_amount
FROM sales_lines
GROUP BY ALL
