SELECT community, date_trunc('hour', make_timestamp(created_utc * 1000000)) AS hour_start,
       count(DISTINCT id) AS n_comments, count(DISTINCT link_id) AS n_threads
FROM {{ fresh_comments }}
GROUP BY ALL
