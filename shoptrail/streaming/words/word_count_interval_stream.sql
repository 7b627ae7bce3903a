-- uses: stream_words
SELECT time_bucket(INTERVAL 5 SECOND, arrived_at, TIMESTAMP '1970-01-01') AS interval_start,
       word, count(*) AS word_count
FROM stream_words
GROUP BY ALL
