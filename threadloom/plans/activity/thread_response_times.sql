SELECT
    p.name AS submission_id,
    count(c.name) AS n_answers,
    first(c.name ORDER BY c.created_utc, c.name) AS first_answer_id,
    min(c.created_utc - p.created_utc) AS first_delay,
    median((c.created_utc - p.created_utc)::DOUBLE) AS median_delay,
    max(c.created_utc - p.created_utc) AS last_delay
FROM raw_submissions p
LEFT JOIN (
    SELECT * FROM raw_comments
    WHERE is_submitter IS NOT TRUE AND NOT regexp_matches(coalesce(body, ''), '(?i)\*i am a bot')
) c ON c.link_id = p.name AND c.created_utc >= p.created_utc
GROUP BY p.name
