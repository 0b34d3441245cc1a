SELECT
    post_id,
    name,
    times_listed,
    (SELECT count(DISTINCT fetch_id) FROM submission_fetches f WHERE f.name = listed.name) AS n_fetches,
    name IN (SELECT name FROM raw_submissions) AS is_stored,
    (SELECT count(DISTINCT id) FROM comment_fetches f WHERE f.link_id = listed.name) AS n_fetched_comments
FROM (
    SELECT post_id, 't3_' || post_id AS name, count(*) AS times_listed
    FROM post_ids
    WHERE post_id IS NOT NULL
    GROUP BY post_id
) listed
