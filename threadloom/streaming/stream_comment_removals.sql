WITH fetches AS (
    SELECT *, regexp_matches(body, '(?i)\[deleted\]|\[removed\]') AS is_gone FROM comment_fetches WHERE id IS NOT NULL
)
SELECT id, fetch_id, link_id AS submission_id, make_timestamp(epoch_us(fetched_at)) AS noticed_at,
       CASE WHEN regexp_matches(body, '(?i)\[deleted\]') THEN 'deleted' ELSE 'removed' END AS marker
FROM fetches f
WHERE is_gone AND (
    id IN (SELECT id FROM raw_comments WHERE NOT regexp_matches(body, '(?i)\[deleted\]|\[removed\]'))
    OR EXISTS (SELECT 1 FROM fetches earlier
        WHERE earlier.id = f.id AND earlier.fetch_id < f.fetch_id AND NOT earlier.is_gone)
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id) = 1
