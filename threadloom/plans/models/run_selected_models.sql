WITH new_posts AS {{ ingest_submissions }}, new_scores AS (
    WITH raw_submissions AS (FROM new_posts) FROM {{ submissions_score_adjusted }}
), rescored AS (
    SELECT word, round(avg(docs_with_word * score_adjusted * tfidf), 3) AS word_score
    FROM {{ thread_tfidf }} LEFT JOIN new_scores ON id = submission_id
    GROUP BY word
)
SELECT word, docs_with_word, earlier.word_score AS previous_score, rescored.word_score
FROM {{ dim_words }} earlier JOIN rescored USING (word)
