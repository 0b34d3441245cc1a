WITH posts AS {{ base_submissions }}, features AS (
    SELECT id, 'upvotes' AS feature, upvotes AS x FROM posts WHERE upvotes IS NOT NULL
    UNION ALL
    SELECT id, 'n_comments', num_comments FROM posts WHERE num_comments IS NOT NULL
), caps AS (
    SELECT feature, list_sort(list(DISTINCT x))[(count(DISTINCT x) + 1) // 2] AS cap FROM features GROUP BY feature
), limited AS (
    SELECT id, feature, least(x, cap) AS capped FROM features JOIN caps USING (feature)
), quartiles AS (
    SELECT feature, quantile_cont(capped::DOUBLE, [0.25, 0.5, 0.75]) AS q FROM limited GROUP BY feature
), centred AS (
    SELECT id, feature, capped, (capped - q[2]) / CASE WHEN q[3] = q[1] THEN 1 ELSE q[3] - q[1] END AS rescaled
    FROM limited JOIN quartiles USING (feature)
), scaled AS (
    SELECT *, coalesce((rescaled - min(rescaled) OVER w) / nullif(max(rescaled) OVER w - min(rescaled) OVER w, 0), 0)
        AS minmax
    FROM centred
    WINDOW w AS (PARTITION BY feature)
)
SELECT
    posts.*,
    u.capped AS upvotes_capped, c.capped AS n_comments_capped,
    u.rescaled AS upvotes_rescaled, c.rescaled AS n_comments_rescaled,
    u.minmax AS upvotes_minmax, c.minmax AS n_comments_minmax,
    (u.minmax + c.minmax) / 2 AS score_adjusted
FROM posts
LEFT JOIN scaled u ON u.id = posts.id AND u.feature = 'upvotes'
LEFT JOIN scaled c ON c.id = posts.id AND c.feature = 'n_comments'
