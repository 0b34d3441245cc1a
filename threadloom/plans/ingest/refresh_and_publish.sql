WITH new_posts AS {{ ingest_submissions }}, new_comments AS {{ ingest_comments }}
SELECT false AS refreshed, * EXCLUDE (first_created, last_created) FROM {{ publish_raw_tables }}
UNION ALL
SELECT true, * EXCLUDE (first_created, last_created)
FROM (
    WITH raw_submissions AS (SELECT * FROM new_posts), raw_comments AS (SELECT * FROM new_comments)
    SELECT * FROM {{ publish_raw_tables }}
)
