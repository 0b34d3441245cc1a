WITH posts AS {{ ingest_submissions }}, comments AS {{ ingest_comments }}
SELECT * FROM (WITH raw_submissions AS (FROM posts), raw_comments AS (FROM comments) FROM {{ dim_words }})
WHERE (SELECT bool_and(passed) FROM {{ key_test_results }})
