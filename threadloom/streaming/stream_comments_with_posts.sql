WITH posts AS (
    SELECT * FROM (
        SELECT name, 'store' AS post_source, NULL AS fetch_id, title, link_flair_text, created_utc FROM raw_submissions
        UNION ALL
        SELECT name, 'stream', fetch_id, title, link_flair_text, created_utc FROM submission_fetches
    )
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetch_id NULLS FIRST) = 1
)
SELECT c.name AS comment_id, link_id AS submission_id, coalesce(post_source, 'missing') AS post_source,
       title, link_flair_text, make_timestamp(created_utc * 1000000) AS post_created
FROM (SELECT DISTINCT name, link_id FROM comment_fetches WHERE name IS NOT NULL AND link_id IS NOT NULL) c
LEFT JOIN posts ON posts.name = c.link_id
