SELECT
    table_name,
    community,
    count(*) AS n_rows,
    coalesce(sum(ups), 0)::BIGINT AS total_ups,
    coalesce(sum(length(content)), 0)::BIGINT AS total_chars,
    make_timestamp(min(created_utc) * 1000000) AS first_created,
    make_timestamp(max(created_utc) * 1000000) AS last_created
FROM (
    SELECT 'submissions' AS table_name, community, ups, selftext AS content, created_utc FROM raw_submissions
    UNION ALL
    SELECT 'comments', community, ups, body, created_utc FROM raw_comments
)
GROUP BY table_name, community
