SELECT * FROM (SELECT * FROM {{ accepted_post_fetches }} UNION ALL BY NAME SELECT * FROM raw_submissions)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC NULLS LAST) = 1
