WITH winners AS (
    SELECT * EXCLUDE (fetch_id)
    FROM {{ accepted_post_fetches }}
    WHERE name IN (SELECT 't3_' || post_id FROM post_ids)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC) = 1
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM raw_submissions WHERE id NOT IN (SELECT id FROM winners)
