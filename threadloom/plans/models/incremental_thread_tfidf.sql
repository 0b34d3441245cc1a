WITH new_posts AS {{ ingest_submissions }}, new_comments AS {{ ingest_comments }}
SELECT * FROM (WITH raw_submissions AS (FROM new_posts), raw_comments AS (FROM new_comments) FROM {{ thread_tfidf }})
