-- The table `texts`, which the surrounding query defines, with the `tokens` of its `text` column.
-- DuckDB drops the dot when it lower-cases a dotted capital I; full Unicode keeps it, which ends a token.
SELECT *, regexp_extract_all(
    lower(replace(regexp_replace(text, '<[^>]+>', '', 'g'), chr(304), 'i' || chr(775))), '[a-z]{2,}'
) AS tokens
FROM texts
