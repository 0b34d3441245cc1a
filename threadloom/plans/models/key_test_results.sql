-- The five key tests on the tables `posts` and `comments`, which the surrounding query defines.
SELECT test_name, n_rows, n_failures, n_failures = 0 AS passed
FROM (
    SELECT 'submissions_id_unique' AS test_name, (SELECT count(*) FROM posts) AS n_rows, count(*) AS n_failures
    FROM (SELECT name FROM posts WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
    UNION ALL
    SELECT 'submissions_id_not_null', count(*), count(*) - count(name) FROM posts
    UNION ALL
    SELECT 'comments_id_unique', (SELECT count(*) FROM comments), count(*)
    FROM (SELECT name FROM comments WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
    UNION ALL
    SELECT 'comments_id_not_null', count(*), count(*) - count(name) FROM comments
    UNION ALL
    SELECT 'comments_submission_exists', (SELECT count(*) FROM comments), count(link_id)
    FROM comments ANTI JOIN posts ON posts.name = comments.link_id
)
