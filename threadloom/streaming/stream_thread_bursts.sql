WITH marked AS (
    SELECT *, coalesce(created_utc - lag(created_utc) OVER (PARTITION BY link_id ORDER BY created_utc) > 3600, true)
        AS opens
    FROM (SELECT DISTINCT link_id, id, created_utc FROM {{ fresh_comments }} WHERE link_id IS NOT NULL)
)
SELECT link_id AS submission_id, make_timestamp(min(created_utc) * 1000000) AS burst_start,
       make_timestamp(max(created_utc) * 1000000) AS burst_end, count(*) AS n_comments
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY link_id ORDER BY created_utc) AS burst_no FROM marked)
GROUP BY link_id, burst_no
HAVING count(*) >= 3
