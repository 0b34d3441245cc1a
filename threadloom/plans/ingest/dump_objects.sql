-- The dump lines of a known record type whose payload is one JSON object.
SELECT line_id, record_type, community, object
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS object FROM archive_lines)
WHERE record_type IN ('submission', 'comment') AND json_type(object) = 'OBJECT'
