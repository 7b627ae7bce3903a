-- uses: people_records
SELECT line_id, file_name, doc IS NOT NULL AS is_record, name, age, sex FROM people_records
