SELECT word, docs_with_word, round(avg(docs_with_word * score_adjusted * tfidf), 3) AS word_score
FROM {{ thread_tfidf }}
JOIN {{ submissions_score_adjusted }} ON id = submission_id
GROUP BY ALL
