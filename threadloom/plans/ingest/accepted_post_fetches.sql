-- The post fetches that the store takes, in its columns and types.
SELECT
    id, name, archived, author.name AS author, author_fullname, author_flair_text, created, created_utc,
    domain, is_self, link_flair_text, link_flair_type,
    try_cast(num_comments AS SMALLINT) AS num_comments, try_cast(num_crossposts AS SMALLINT) AS num_crossposts,
    permalink, try_cast(score AS SMALLINT) AS score, try_cast(ups AS SMALLINT) AS ups,
    try_cast(upvote_ratio::VARCHAR AS DECIMAL(3, 2)) AS upvote_ratio, selftext,
    try_cast(subreddit_subscribers AS INTEGER) AS subreddit_subscribers, title, url, community, fetch_id
FROM submission_fetches
WHERE fetch_id NOT IN (SELECT fetch_id FROM {{ store_constraint_violations }} WHERE table_name = 'submissions')
