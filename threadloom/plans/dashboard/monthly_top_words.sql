WITH monthly AS (
    SELECT p.community, date_trunc('month', creation_date)::DATE AS month_start, word,
           count(*) AS n_threads, sum(tfidf * score_adjusted) AS word_score
    FROM {{ thread_tfidf }}
    JOIN {{ submissions_score_adjusted }} s ON s.id = submission_id
    JOIN raw_submissions p ON p.name = submission_id
    WHERE creation_date IS NOT NULL AND score_adjusted IS NOT NULL
    GROUP BY ALL
)
SELECT community, month_start,
       row_number() OVER (PARTITION BY community, month_start
           ORDER BY round(word_score, 9) DESC, word)::INTEGER AS rank_no,
       word, n_threads, word_score
FROM monthly
QUALIFY rank_no <= 20
