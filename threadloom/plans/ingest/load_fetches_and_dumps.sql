WITH accepted AS (
    SELECT 'submissions' AS table_name, id, community, author, ups, selftext AS content, fetch_id
    FROM {{ accepted_post_fetches }}
    UNION ALL
    SELECT 'comments', id, community, author, ups, body, fetch_id FROM {{ accepted_comment_fetches }}
), times AS (
    SELECT 'submissions' AS table_name, fetch_id, fetched_at FROM submission_fetches
    UNION
    SELECT 'comments', fetch_id, fetched_at FROM comment_fetches
), offers AS (
    SELECT 'submissions' AS table_name, id, community, author, ups, selftext AS content,
           'store' AS origin, NULL::BIGINT AS origin_id, 0 AS load_no
    FROM raw_submissions
    UNION ALL
    SELECT 'comments', id, community, author, ups, body, 'store', NULL, 0 FROM raw_comments
    UNION ALL
    SELECT record_type || 's', cells['id'], community, cells['author'], cells['ups']::SMALLINT,
           coalesce(cells['selftext'], cells['body']), 'dump', line_id, 2
    FROM {{ winning_dump_lines }}
    UNION ALL
    SELECT table_name, id, community, author, ups, content, 'fetch', fetch_id,
           CASE WHEN epoch_us(fetched_at) < epoch_us(TIMESTAMP '2024-01-16') THEN 1 ELSE 3 END
    FROM accepted JOIN times USING (table_name, fetch_id)
    QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY fetch_id DESC) = 1
)
SELECT * EXCLUDE (load_no) FROM offers QUALIFY row_number() OVER (PARTITION BY table_name, id ORDER BY load_no DESC) = 1
