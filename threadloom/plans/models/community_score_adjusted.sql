WITH features AS (
    SELECT name AS id, community AS peer_group, 'upvotes' AS feature, ups AS x FROM raw_submissions
    UNION ALL
    SELECT name, community, 'n_comments', num_comments FROM raw_submissions
), scaled AS {{ scaled_features }}
SELECT u.id, u.peer_group AS community, u.cap AS upvotes_cap,
       c.cap AS n_comments_cap, (u.scaled + c.scaled) / 2 AS score_adjusted
FROM scaled u
JOIN scaled c ON c.id = u.id AND u.feature = 'upvotes' AND c.feature = 'n_comments'
