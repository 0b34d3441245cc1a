WITH pooled AS (
    SELECT name, link_id, parent_id FROM raw_comments UNION SELECT name, link_id, parent_id FROM comment_fetches
), posts AS (
    SELECT name FROM raw_submissions UNION SELECT name FROM submission_fetches WHERE name IS NOT NULL
)
SELECT * FROM (
    SELECT
        *,
        link_id NOT IN (SELECT name FROM posts) AS missing_post,
        parent_id != link_id AND parent_id NOT IN (SELECT name FROM pooled WHERE name IS NOT NULL) AS missing_parent
    FROM pooled
    WHERE name IS NOT NULL AND link_id IS NOT NULL AND parent_id IS NOT NULL
)
WHERE missing_post OR missing_parent
