WITH fetches AS (
    SELECT DISTINCT
        date_trunc('week', make_timestamp(epoch_us(fetched_at)))::DATE AS week_start,
        fetch_id,
        id,
        fetch_id IN (SELECT fetch_id FROM {{ accepted_comment_fetches }}) AS accepted
    FROM comment_fetches
), first_weeks AS (
    SELECT id, min(week_start) AS first_week
    FROM fetches
    WHERE accepted AND id NOT IN (SELECT id FROM raw_comments)
    GROUP BY id
), weeks AS (
    SELECT
        week_start,
        count(*) AS n_fetches,
        count(*) FILTER (NOT accepted) AS n_rejected,
        count(DISTINCT id) FILTER (accepted AND first_week = week_start) AS n_inserted,
        count(DISTINCT id) FILTER (accepted AND first_week IS DISTINCT FROM week_start) AS n_replaced
    FROM fetches
    LEFT JOIN first_weeks USING (id)
    GROUP BY week_start
)
SELECT *, ((SELECT count(*) FROM raw_comments) + sum(n_inserted) OVER (ORDER BY week_start))::BIGINT AS store_rows
FROM weeks
