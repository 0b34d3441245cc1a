WITH loaded_posts AS (
    SELECT * FROM {{ accepted_post_fetches }} WHERE name IN (SELECT name FROM {{ select_ids_by_date_range }})
), candidates AS (
    SELECT 'submissions' AS table_name, id, community, ups, selftext AS content, fetch_id FROM loaded_posts
    UNION ALL
    SELECT 'submissions', id, community, ups, selftext, NULL FROM raw_submissions
    UNION ALL
    SELECT 'comments', id, community, ups, body, fetch_id
    FROM {{ accepted_comment_fetches }}
    WHERE link_id IN (SELECT name FROM loaded_posts)
    UNION ALL
    SELECT 'comments', id, community, ups, body, NULL FROM raw_comments
)
SELECT * FROM candidates
QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY fetch_id DESC NULLS LAST) = 1
