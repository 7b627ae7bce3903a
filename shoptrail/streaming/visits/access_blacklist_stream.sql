SELECT msg_id, raw_line
FROM stream_lines ANTI JOIN blocked_users ON username = string_split(raw_line, ',')[2]
WHERE topic = 'access'
