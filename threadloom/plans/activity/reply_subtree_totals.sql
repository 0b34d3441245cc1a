WITH RECURSIVE below AS (
    SELECT name AS id, link_id, name AS descendant, 0 AS steps, ups
    FROM raw_comments
    WHERE name IN (SELECT id FROM {{ reply_tree }} WHERE depth IS NOT NULL)
    UNION ALL
    SELECT b.id, b.link_id, c.name, b.steps + 1, c.ups
    FROM below b
    JOIN raw_comments c ON c.parent_id = b.descendant AND c.link_id = b.link_id AND c.parent_id != c.link_id
)
SELECT id, link_id AS submission_id, count(*) - 1 AS n_descendants, max(steps) AS height,
       coalesce(sum(ups), 0)::BIGINT AS subtree_upvotes
FROM below
GROUP BY id, link_id
