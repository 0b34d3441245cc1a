SELECT
    author_fullname AS author_id,
    first(author ORDER BY created_utc DESC NULLS LAST, name DESC) FILTER (author IS NOT NULL) AS author_name,
    count(*) FILTER (is_post) AS n_posts,
    count(*) FILTER (NOT is_post) AS n_comments,
    count(DISTINCT thread) AS n_threads,
    count(DISTINCT community) AS n_communities,
    coalesce(sum(ups), 0)::BIGINT AS total_upvotes,
    make_timestamp(min(created_utc) * 1000000) AS first_seen,
    make_timestamp(max(created_utc) * 1000000) AS last_seen
FROM {{ contributions }}
WHERE author_fullname IS NOT NULL
GROUP BY author_fullname
