-- The well-formed order headers.
SELECT line_id, f[1] AS ordernumber, f[2] AS locationid, f[3] AS dateid
FROM (SELECT line_id, string_split(raw_line, ',') AS f FROM tb_stock)
WHERE len(f) = 3
