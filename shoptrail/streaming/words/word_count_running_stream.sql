-- uses: stream_words
SELECT word, count(*) AS word_count FROM stream_words GROUP BY word
