-- One row for each occurrence of a word in a document.
SELECT * FROM (SELECT doc_id, unnest(regexp_split_to_array(text, '[ \n\r]')) AS word FROM documents) WHERE word <> ''
