-- uses: word_count_running_stream
SELECT * FROM word_count_running_stream
