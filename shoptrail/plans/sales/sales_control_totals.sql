-- uses: sales_lines
SELECT count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS total_qty, coalesce(sum(amount), 0) AS stated_amount,
       coalesce(sum(qty * price), 0) AS recomputed_amount, count(*) FILTER (amount <> qty * price) AS mismatch_lines,
       count(*) FILTER (qty < 0) AS return_lines, count(*) FILTER (price = 0) AS free_lines
FROM sales_lines
