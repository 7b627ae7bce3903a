-- The well-formed order lines.
SELECT line_id, f[1] AS ordernumber, TRY_CAST(f[2] AS INT) AS rownum, f[3] AS itemid, TRY_CAST(f[4] AS INT) AS qty,
       TRY_CAST(f[5] AS DECIMAL(28, 2)) AS price, TRY_CAST(f[6] AS DECIMAL(28, 2)) AS amount
FROM (SELECT line_id, string_split(raw_line, ',') AS f FROM tb_stock_detail)
WHERE len(f) = 6
  AND regexp_full_match(f[2], ' *-?\d{1,9} *') AND regexp_full_match(f[4], ' *-?\d{1,9} *')
  AND regexp_full_match(f[5], ' *-?\d{1,12}(\.\d{1,2})? *') AND regexp_full_match(f[6], ' *-?\d{1,12}(\.\d{1,2})? *')
