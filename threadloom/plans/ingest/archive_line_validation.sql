WITH faults AS (
    SELECT
        line_id,
        list(field_name ORDER BY field_name) FILTER (required AND cell IS NULL) AS missing,
        list(field_name ORDER BY field_name) FILTER (cell IS NOT NULL AND NOT fits) AS unfit
    FROM {{ dump_cells }}
    GROUP BY line_id
)
SELECT
    l.line_id,
    CASE WHEN record_type NOT IN ('submission', 'comment') THEN 'unknown_type'
         WHEN f.line_id IS NULL THEN 'not_object'
         WHEN missing IS NOT NULL THEN 'missing_required'
         WHEN unfit IS NOT NULL THEN 'bad_value'
         ELSE 'ok' END AS verdict,
    coalesce(missing, unfit, []) AS bad_fields
FROM archive_lines l
LEFT JOIN faults f ON f.line_id = l.line_id
