WITH ranges AS (
    SELECT
        request_id,
        community,
        CASE WHEN coalesce(start_date, '') = '' THEN requested_on - 365
             WHEN regexp_full_match(start_date, '\d{4}-\d{2}-\d{2}')
                 THEN try_cast(start_date AS DATE) END AS range_start,
        CASE WHEN coalesce(end_date, '') = '' THEN requested_on
             WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(end_date AS DATE) END AS range_end
    FROM ingest_requests
)
SELECT DISTINCT request_id, name, range_start, range_end
FROM ranges
JOIN submission_fetches USING (community)
WHERE name IS NOT NULL AND created_utc >= epoch(range_start) AND created_utc < epoch(range_end)
