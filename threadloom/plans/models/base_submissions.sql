SELECT
    name AS id, archived, author_fullname AS author_id, author AS author_name, author_flair_text,
    make_timestamp(created_utc * 1000000) AS created_at_utc, created_at_utc::DATE AS creation_date,
    domain, is_self, link_flair_text, link_flair_type, num_comments, num_crossposts,
    'https://reddit.com' || permalink AS submission_url, ups AS upvotes, upvote_ratio, selftext,
    subreddit_subscribers, title, url
FROM raw_submissions
