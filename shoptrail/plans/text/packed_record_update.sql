-- uses: profile_records
SELECT msg_id, CASE WHEN raw_line IS NOT NULL THEN coalesce(string_agg(field, '|' ORDER BY name), '') END AS packed
FROM profile_records
LEFT JOIN (
    SELECT msg_id, split_part(piece, '=', 1) AS name, if(name = 'city', 'city=hidden', arg_max(piece, place)) AS field
    FROM (
        SELECT msg_id, unnest(string_split(raw_line, '|')) AS piece,
               generate_subscripts(string_split(raw_line, '|'), 1) AS place
        FROM profile_records
    )
    WHERE contains(piece, '=')
    GROUP BY msg_id, name
) USING (msg_id)
GROUP BY msg_id, raw_line
