WITH texts AS (SELECT page_id AS id, html AS text FROM pages)
SELECT id AS page_id, * EXCLUDE (id) FROM {{ document_weights }} WHERE word NOT IN (SELECT word FROM stop_words)
