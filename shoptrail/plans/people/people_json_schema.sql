-- uses: people_records
SELECT file_name, field_name,
       CASE WHEN bool_and(kind = 'integer') THEN 'bigint'
            WHEN bool_and(kind IN ('integer', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean' WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct' ELSE 'string' END AS field_type,
       count(kind) AS value_count
FROM (
    SELECT file_name, member.key AS field_name,
           CASE WHEN member.type LIKE '%BIGINT' AND TRY_CAST(member.value AS BIGINT) IS NOT NULL THEN 'integer'
                ELSE nullif(member.type, 'NULL') END AS kind
    FROM people_records, json_each(doc) AS member
)
GROUP BY file_name, field_name
