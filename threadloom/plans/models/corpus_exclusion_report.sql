WITH texts AS (
    SELECT name AS submission_id, false AS is_comment, unnest([title, selftext]) AS text FROM raw_submissions
    UNION ALL
    SELECT link_id, true, body FROM {{ readable_comments }}
), threads AS (
    SELECT
        submission_id,
        count(*) FILTER (is_comment) AS n_kept_comments,
        bool_or(regexp_matches(text, '(?i)\[deleted\]|\[removed\]|\[view poll\]'))
            FILTER (NOT is_comment) AS post_marker,
        bool_or(regexp_matches(text, '(?i)\[view poll\]')) FILTER (is_comment) AS poll_comment,
        sum(len(tokens))::BIGINT AS all_tokens
    FROM {{ tokenized_texts }}
    GROUP BY submission_id
)
SELECT
    submission_id,
    CASE WHEN is_self IS NOT TRUE THEN 'not_self'
         WHEN title IS NULL OR selftext IS NULL THEN 'no_text'
         WHEN post_marker THEN 'post_marker'
         WHEN n_kept_comments = 0 THEN 'no_comments'
         WHEN poll_comment THEN 'poll_comment'
         WHEN all_tokens <= 30 THEN 'too_short'
         ELSE 'included' END AS status,
    n_kept_comments,
    CASE WHEN status IN ('too_short', 'included') THEN all_tokens END AS n_tokens
FROM threads
JOIN raw_submissions ON name = submission_id
