WITH texts AS (
    SELECT id, link_id, make_timestamp(created_utc * 1000000)::DATE AS mention_date, body AS text
    FROM comment_fetches
    WHERE id IS NOT NULL AND created_utc IS NOT NULL
        AND NOT regexp_matches(body, '(?i)\[deleted\]|\[removed\]|\*i am a bot')
)
SELECT topic, mention_date, count(DISTINCT id) AS n_comments, count(DISTINCT link_id) AS n_threads
FROM (SELECT *, unnest(tokens) AS topic FROM {{ tokenized_texts }})
JOIN {{ topics }} USING (topic)
GROUP BY ALL
