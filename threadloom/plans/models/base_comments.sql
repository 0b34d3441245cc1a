SELECT
    name AS id, archived, author_fullname AS author_id, author AS author_name, author_flair_text, body,
    make_timestamp(created_utc * 1000000) AS created_at_utc, created_at_utc::DATE AS creation_date,
    distinguished, is_submitter, link_id AS submission_id, parent_id,
    'https://reddit.com' || permalink AS url, ups AS upvotes
FROM raw_comments
