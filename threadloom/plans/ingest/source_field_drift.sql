WITH objects AS {{ dump_objects }}, declared AS {{ declared_fields }}, present AS (
    SELECT record_type, entry.key AS field_name, count(*) AS n_present,
           count(*) FILTER (json(entry.value)::VARCHAR IN ('null', '[]', '{}')) AS n_empty
    FROM objects, json_each(object) entry
    GROUP BY ALL
), fields AS (
    SELECT record_type, field_name, column_type IS NOT NULL AS is_declared,
           coalesce(n_present, 0) AS n_present, coalesce(n_empty, 0) AS n_empty
    FROM present FULL JOIN declared USING (record_type, field_name)
)
SELECT *, (SELECT count(*) FROM objects o WHERE o.record_type = fields.record_type) - n_present AS n_absent
FROM fields
