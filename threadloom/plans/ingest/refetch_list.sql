WITH reasons AS (
    SELECT 't3_' || post_id AS name, 'listed_not_stored' AS reason
    FROM post_ids ANTI JOIN raw_submissions p ON p.id = post_id
    WHERE post_id IS NOT NULL
    UNION
    SELECT link_id, 'comments_without_post' FROM raw_comments ANTI JOIN raw_submissions p ON p.name = link_id
    UNION
    SELECT name, 'comments_missing'
    FROM raw_submissions p
    WHERE num_comments > (SELECT count(*) FROM raw_comments c WHERE c.link_id = p.name)
    UNION
    SELECT link_id, 'parent_missing'
    FROM raw_comments
    WHERE parent_id != link_id AND parent_id NOT IN (SELECT name FROM raw_comments)
)
SELECT name[4:] AS post_id, list(reason ORDER BY reason) AS reasons
FROM reasons
WHERE starts_with(name, 't3_')
GROUP BY name
