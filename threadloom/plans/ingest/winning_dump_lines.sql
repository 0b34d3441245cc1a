-- The latest storable dump line of each record, with its fields as a map of texts.
SELECT line_id, record_type, community, cells
FROM (
    SELECT line_id, record_type, community, map(list(field_name), list(cell)) AS cells
    FROM {{ dump_cells }}
    WHERE line_id IN (SELECT line_id FROM {{ archive_line_validation }} WHERE verdict = 'ok')
    GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY record_type, cells['id'] ORDER BY line_id DESC) = 1
