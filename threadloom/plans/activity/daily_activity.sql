WITH days AS (
    SELECT
        community,
        make_timestamp(created_utc * 1000000)::DATE AS activity_date,
        count(*) FILTER (is_post) AS n_posts,
        count(*) FILTER (NOT is_post) AS n_comments,
        count(DISTINCT author_fullname) AS n_authors,
        count(*) FILTER (regexp_matches(content, '(?i)\[deleted\]|\[removed\]')) AS n_removed,
        max(subreddit_subscribers) AS subscribers
    FROM {{ contributions }}
    WHERE created_utc IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (subscribers), (
    SELECT sum(n_comments)::BIGINT FROM days earlier
    WHERE earlier.community = days.community
        AND earlier.activity_date BETWEEN days.activity_date - 6 AND days.activity_date
) AS comments_7d, subscribers
FROM days
