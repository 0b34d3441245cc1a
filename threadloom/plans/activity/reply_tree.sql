WITH RECURSIVE attached AS (
    SELECT name, link_id, 1 AS depth, name AS top_id FROM raw_comments WHERE parent_id = link_id
    UNION ALL
    SELECT c.name, c.link_id, a.depth + 1, a.top_id
    FROM attached a
    JOIN raw_comments c ON c.parent_id = a.name AND c.link_id = a.link_id AND c.parent_id != c.link_id
)
SELECT name AS id, link_id AS submission_id, depth, top_id FROM raw_comments LEFT JOIN attached USING (name, link_id)
