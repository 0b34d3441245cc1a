WITH terms AS {{ thread_tfidf }}, pairs AS (
    SELECT a.word AS topic, b.word, count(*) AS n_shared,
           count(*) / (a.docs_with_word + b.docs_with_word - count(*)) AS overlap
    FROM terms a
    JOIN terms b ON b.submission_id = a.submission_id AND b.word != a.word
    WHERE a.word IN (FROM {{ topics }})
    GROUP BY a.word, b.word, a.docs_with_word, b.docs_with_word
    HAVING count(*) >= 2
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY overlap DESC, word)::INTEGER AS rank_no,
       word, n_shared, overlap
FROM pairs
QUALIFY rank_no <= 10
