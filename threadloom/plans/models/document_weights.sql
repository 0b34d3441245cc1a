-- TF-IDF, stop words included, of the table `texts` (id, text), which the surrounding query defines.
WITH corpus AS (
    SELECT id, tokens FROM {{ tokenized_texts }}
    WHERE NOT regexp_matches(text, '(?i)\[deleted\]|\[removed\]|\[view poll\]')
), terms AS (
    SELECT id, word, count(*) / n_tokens AS tf, count(*) OVER (PARTITION BY word) AS docs_with_word
    FROM (SELECT id, len(tokens) AS n_tokens, unnest(tokens) AS word FROM corpus WHERE len(tokens) > 30)
    GROUP BY id, word, n_tokens
)
SELECT *, tf * idf AS tfidf FROM (SELECT *, ln((SELECT count(*) FROM corpus) / docs_with_word) AS idf FROM terms)
