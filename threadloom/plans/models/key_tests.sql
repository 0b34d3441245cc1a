SELECT 'store' AS layer, *
FROM (WITH posts AS (FROM raw_submissions), comments AS (FROM raw_comments) FROM {{ key_test_results }})
UNION ALL
SELECT 'fetches', *
FROM (WITH posts AS (FROM submission_fetches), comments AS (FROM comment_fetches) FROM {{ key_test_results }})
