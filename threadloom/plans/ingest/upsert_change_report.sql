WITH winners AS (
    SELECT * FROM {{ accepted_post_fetches }} QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetch_id DESC) = 1
), fetched_cells AS (
    FROM (SELECT id AS record, COLUMNS(* EXCLUDE (fetch_id))::VARCHAR FROM winners)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record))))
), stored_cells AS (
    FROM (SELECT id AS record, COLUMNS(*)::VARCHAR FROM raw_submissions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (record))))
), differences AS (
    SELECT record AS id, list(column_name ORDER BY column_name) AS changed_columns
    FROM fetched_cells f
    JOIN stored_cells s USING (record, column_name)
    WHERE f.cell IS DISTINCT FROM s.cell
    GROUP BY record
)
SELECT
    w.id,
    w.fetch_id,
    CASE WHEN s.id IS NULL THEN 'insert' WHEN d.id IS NULL THEN 'unchanged' ELSE 'replace' END AS change_type,
    coalesce(d.changed_columns, []) AS changed_columns,
    w.ups::BIGINT - s.ups AS ups_change
FROM winners w
LEFT JOIN raw_submissions s ON s.id = w.id
LEFT JOIN differences d ON d.id = w.id
