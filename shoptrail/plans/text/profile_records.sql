-- Each visitor record once, with its usable fields as [name, value].
SELECT DISTINCT msg_id, raw_line,
       [
           string_split(piece, '=')
           FOR piece IN string_split(raw_line, '|')
           IF regexp_full_match(piece, '[^=]*=[^=]+')
       ] AS fields
FROM stream_lines
WHERE topic = 'profile'
