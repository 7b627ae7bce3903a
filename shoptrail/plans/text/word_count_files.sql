-- uses: document_words
SELECT word, count(*) AS word_count FROM document_words GROUP BY word
