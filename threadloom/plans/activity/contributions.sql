-- Posts and comments in one table.
SELECT true AS is_post, name, name AS thread, community, author_fullname, author, created_utc, ups,
       selftext AS content, subreddit_subscribers
FROM raw_submissions
UNION ALL
SELECT false, name, link_id, community, author_fullname, author, created_utc, ups, body, NULL FROM raw_comments
