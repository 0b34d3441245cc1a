SELECT *, CASE sign(difference)
    WHEN 0 THEN 'match' WHEN 1 THEN 'comments_missing' WHEN -1 THEN 'claim_too_low' ELSE 'unknown'
END AS status
FROM (
    SELECT p.name AS submission_id, p.num_comments AS n_claimed, count(c.name) AS n_stored,
           count(*) FILTER (c.parent_id = c.link_id) AS n_top_level, p.num_comments - count(c.name) AS difference
    FROM raw_submissions p
    LEFT JOIN raw_comments c ON c.link_id = p.name
    GROUP BY p.name, p.num_comments
)
