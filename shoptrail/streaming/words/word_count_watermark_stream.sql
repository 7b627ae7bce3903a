-- A stream's first watermark is the start of 1970.
-- uses: word_count_sliding_stream
SELECT *
FROM word_count_sliding_stream
WHERE window_end > TIMESTAMP '1970-01-01'
  AND window_end <= (SELECT max(arrived_at) FROM stream_lines WHERE topic = 'words') - INTERVAL 1 MINUTE
