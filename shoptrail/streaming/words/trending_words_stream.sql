-- uses: word_count_sliding_stream
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY word_count - previous_count DESC, word)::INT AS place,
       word, word_count, previous_count
FROM (
    SELECT now.window_end, now.word, now.word_count, coalesce(earlier.word_count, 0) AS previous_count
    FROM word_count_sliding_stream AS now
    LEFT JOIN word_count_sliding_stream AS earlier ON earlier.window_end = now.window_start AND earlier.word = now.word
)
WHERE word_count > previous_count
QUALIFY place <= 10
