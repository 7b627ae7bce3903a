-- uses: stream_words
SELECT window_start, window_start + INTERVAL 9 SECOND AS window_end, word, count(*) AS word_count
FROM (
    SELECT time_bucket(INTERVAL 3 SECOND, arrived_at, TIMESTAMP '1970-01-01') - to_seconds(unnest([0, 3, 6]))
               AS window_start,
           word
    FROM stream_words
)
GROUP BY window_start, word
