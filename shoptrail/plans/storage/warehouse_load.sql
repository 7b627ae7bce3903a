SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' ELSE 'int' END AS data_type,
       row_count, row_count - filled AS null_count
FROM (
    SELECT 'user_visit_action' AS table_name, *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM user_visit_action)
         UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    JOIN (DESCRIBE user_visit_action) USING (column_name)
    UNION ALL
    SELECT 'user_info', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM user_info)
         UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    JOIN (DESCRIBE user_info) USING (column_name)
    UNION ALL
    SELECT 'product_info', *
    FROM (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM product_info)
         UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE row_count)))
    JOIN (DESCRIBE product_info) USING (column_name)
)
