WITH tests AS (
    WITH posts AS (FROM raw_submissions), comments AS (FROM raw_comments) FROM {{ key_test_results }}
), tables AS (
    SELECT 'submissions_score_adjusted' AS node, count(*) AS n_rows, sum(score_adjusted) AS total,
           (SELECT bool_and(passed) FROM tests WHERE test_name LIKE 'submissions%') AS built
    FROM {{ submissions_score_adjusted }}
    UNION ALL
    SELECT 'thread_tfidf', count(*), sum(tfidf), (SELECT bool_and(passed) FROM tests) FROM {{ thread_tfidf }}
    UNION ALL
    SELECT 'dim_words', count(*), sum(word_score), (SELECT bool_and(passed) FROM tests) FROM {{ dim_words }}
)
SELECT 'base_submissions' AS node, 'view' AS kind, 'built' AS status, count(*) AS n_rows, NULL::DOUBLE AS total
FROM raw_submissions
UNION ALL
SELECT 'base_comments', 'view', 'built', count(*), NULL FROM raw_comments
UNION ALL
SELECT test_name, 'test', CASE WHEN passed THEN 'pass' ELSE 'fail' END, n_failures, NULL FROM tests
UNION ALL
SELECT node, 'table', CASE WHEN built THEN 'built' ELSE 'skipped' END,
       CASE WHEN built THEN n_rows END, CASE WHEN built THEN coalesce(total, 0) END
FROM tables
