WITH numbered AS (
    SELECT p.name AS submission_id, title, selftext, body,
           row_number() OVER (PARTITION BY p.name ORDER BY c.created_utc NULLS LAST, c.name) AS position
    FROM raw_submissions p
    JOIN {{ readable_comments }} c ON c.link_id = p.name
    WHERE is_self AND title IS NOT NULL AND NOT regexp_matches(selftext, '(?i)\[deleted\]|\[removed\]|\[view poll\]')
)
SELECT
    submission_id,
    ((position + 199) // 200)::INTEGER AS page_no,
    count(*)::INTEGER AS n_comments,
    string_agg(CASE WHEN position = 1 THEN title || ' ' || selftext || ' ' ELSE '' END || body, ' '
        ORDER BY position) AS body
FROM numbered
GROUP BY submission_id, page_no
