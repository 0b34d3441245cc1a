WITH latest AS (
    SELECT * FROM submission_fetches
    WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM raw_submissions)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY fetch_id DESC) = 1
), saved AS (
    SELECT DISTINCT word, idf FROM {{ thread_tfidf }}
), texts AS (
    SELECT name AS submission_id, unnest([title, selftext]) AS text
    FROM latest
    WHERE is_self AND NOT regexp_matches(title || chr(10) || selftext, '(?i)\[deleted\]|\[removed\]|\[view poll\]')
), terms AS (
    SELECT submission_id, word, count(*) / sum(count(*)) OVER (PARTITION BY submission_id) AS tf
    FROM (SELECT submission_id, unnest(tokens) AS word FROM {{ tokenized_texts }})
    GROUP BY submission_id, word
)
SELECT submission_id, word, tf, idf, tf * idf AS tfidf FROM terms JOIN saved USING (word)
