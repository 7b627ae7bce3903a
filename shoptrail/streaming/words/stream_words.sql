-- One row for each occurrence of a word in the stream.
SELECT *
FROM (SELECT arrived_at, unnest(string_split(raw_line, ' ')) AS word FROM stream_lines WHERE topic = 'words')
WHERE word <> ''
