WITH texts AS (SELECT doc_id AS id, text FROM documents)
SELECT id AS doc_id, * EXCLUDE (id) FROM {{ document_weights }} WHERE word NOT IN (SELECT word FROM stop_words)
