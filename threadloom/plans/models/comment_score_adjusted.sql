WITH counted AS (
    SELECT name AS id, link_id AS submission_id, ups AS upvotes,
           (SELECT count(*) FROM raw_comments r WHERE r.parent_id = c.name AND r.name != c.name) AS n_replies
    FROM raw_comments c
), features AS (
    SELECT id, 'all' AS peer_group, 'upvotes' AS feature, upvotes AS x FROM counted
    UNION ALL
    SELECT id, 'all', 'n_replies', n_replies FROM counted
)
SELECT counted.*, score_adjusted
FROM counted
JOIN (SELECT id, CASE WHEN count(scaled) = 2 THEN avg(scaled) END AS score_adjusted
      FROM {{ scaled_features }} GROUP BY id) USING (id)
