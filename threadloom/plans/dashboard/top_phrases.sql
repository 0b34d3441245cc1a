WITH texts AS (
    SELECT name, body AS text FROM {{ readable_comments }} WHERE NOT regexp_matches(body, '(?i)\[view poll\]')
), words AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS n
    FROM (SELECT name, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place FROM {{ tokenized_texts }})
    WHERE word NOT IN (SELECT word FROM stop_words)
), phrases AS (
    SELECT a.word || ' ' || b.word AS phrase, count(*) AS n_occurrences, 2 * count(*) / (a.n + b.n) AS cohesion
    FROM words a
    JOIN words b ON b.name = a.name AND b.place = a.place + 1
    GROUP BY a.word, b.word, a.n, b.n
    HAVING count(*) >= 3
)
SELECT row_number() OVER (ORDER BY cohesion DESC, phrase)::INTEGER AS rank_no, * FROM phrases QUALIFY rank_no <= 100
