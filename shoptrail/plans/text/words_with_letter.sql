-- uses: document_words
SELECT doc_id, list(word ORDER BY word) AS words, count(*) AS match_count
FROM document_words
WHERE contains(word, 'h')
GROUP BY doc_id
