-- The fields that each kind of dump line declares: the columns of its store, without the community.
SELECT 'submission' AS record_type, column_name AS field_name, column_type, column_name IN ('id', 'name') AS required
FROM (DESCRIBE raw_submissions)
WHERE column_name != 'community'
UNION ALL
SELECT 'comment', column_name, column_type, column_name IN ('id', 'name', 'link_id', 'parent_id')
FROM (DESCRIBE raw_comments)
WHERE column_name != 'community'
