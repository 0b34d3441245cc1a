WITH fetches AS (
    SELECT 'submissions' AS table_name, community, fetch_id, epoch_us(fetched_at) AS micros FROM submission_fetches
    UNION
    SELECT 'comments', community, fetch_id, epoch_us(fetched_at) FROM comment_fetches
), latest_comments AS (
    FROM {{ accepted_comment_fetches }} QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC) = 1
), pending AS (
    SELECT 'submissions' AS table_name, fetch_id, true AS is_pending
    FROM {{ upsert_change_report }} WHERE change_type != 'unchanged'
    UNION ALL
    SELECT 'comments', fetch_id, true
    FROM latest_comments
    SEMI JOIN (SELECT * EXCLUDE (fetch_id) FROM latest_comments EXCEPT FROM raw_comments) USING (id)
)
SELECT
    table_name,
    community,
    make_timestamp(max(micros)) AS last_fetched_at,
    count(is_pending) AS n_pending,
    make_timestamp(min(micros) FILTER (is_pending)) AS oldest_pending_at,
    coalesce(max(micros) // 1000000 - min(micros) FILTER (is_pending) // 1000000, 0) AS seconds_behind
FROM fetches LEFT JOIN pending USING (table_name, fetch_id)
GROUP BY ALL
