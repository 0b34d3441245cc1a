-- Caps and min-max scaling of the table `features` (id, peer_group, feature, x), which the surrounding query defines.
SELECT id, peer_group, feature, low, cap,
       CASE WHEN x IS NULL THEN NULL WHEN cap = low THEN 0
           ELSE (least(x, cap)::DOUBLE - low) / (cap::DOUBLE - low) END AS scaled
FROM features
LEFT JOIN (
    SELECT peer_group, feature, min(x) AS low, list_sort(list(DISTINCT x))[(count(DISTINCT x) + 1) // 2] AS cap
    FROM features
    WHERE x IS NOT NULL
    GROUP BY ALL
) USING (peer_group, feature)
