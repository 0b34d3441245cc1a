WITH features AS (
    SELECT name AS id, 'all' AS peer_group, 'upvotes' AS feature, ups AS x FROM raw_submissions
    UNION ALL
    SELECT name, 'all', 'n_comments', num_comments FROM raw_submissions
), bounds AS (
    SELECT DISTINCT feature, low::DOUBLE AS low, cap::DOUBLE AS cap FROM {{ scaled_features }} WHERE cap IS NOT NULL
), scaled AS (
    SELECT DISTINCT name, fetch_id, feature,
           CASE WHEN x IS NULL OR cap IS NULL THEN NULL WHEN cap = low THEN 0
                ELSE greatest(0, least(1, (x - low) / (cap - low))) END AS scaled
    FROM (SELECT name, fetch_id, unnest(['upvotes', 'n_comments']) AS feature, unnest([ups, num_comments]) AS x
          FROM submission_fetches)
    LEFT JOIN bounds USING (feature)
    WHERE name IS NOT NULL
)
SELECT name AS submission_id, max(fetch_id) AS fetch_id,
       first(score ORDER BY fetch_id DESC) AS score_adjusted, max(score) AS peak_score
FROM (SELECT name, fetch_id, CASE WHEN count(scaled) = 2 THEN avg(scaled) END AS score
      FROM scaled GROUP BY name, fetch_id)
GROUP BY name
