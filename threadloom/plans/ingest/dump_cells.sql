-- One row per dump object and declared field: its value as text (null if blank) and whether that fits the column.
WITH found AS (
    SELECT *, json_extract(object, '$.' || field_name) AS given
    FROM {{ dump_objects }} JOIN {{ declared_fields }} USING (record_type)
), resolved AS (
    SELECT *, CASE WHEN field_name = 'author' AND json_type(given) = 'OBJECT' THEN given -> '$.name'
                   ELSE given END AS value
    FROM found
), typed AS (
    SELECT
        *,
        json_type(value) AS kind,
        CASE WHEN json(value)::VARCHAR NOT IN ('null', '[]', '{}') THEN value ->> '$' END AS cell
    FROM resolved
)
SELECT line_id, record_type, community, field_name, required, cell, CASE
    WHEN column_type = 'VARCHAR' THEN kind = 'VARCHAR'
    WHEN column_type = 'BOOLEAN' THEN kind = 'BOOLEAN'
    WHEN kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN false
    WHEN column_type LIKE 'DECIMAL%' THEN try_cast(cell AS DECIMAL(3, 2)) IS NOT NULL
    WHEN try_cast(cell AS DOUBLE) % 1 != 0 THEN false
    WHEN column_type = 'SMALLINT' THEN try_cast(cell AS SMALLINT) IS NOT NULL
    WHEN column_type = 'INTEGER' THEN try_cast(cell AS INTEGER) IS NOT NULL
    ELSE try_cast(cell AS BIGINT) IS NOT NULL
END AS fits
FROM typed
