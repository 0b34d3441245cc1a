SELECT
    topic,
    row_number() OVER (PARTITION BY topic
        ORDER BY round(tfidf * score_adjusted, 9) DESC, submission_id)::INTEGER AS rank_no,
    submission_id, tfidf * score_adjusted AS relevance, title, upvotes
FROM {{ thread_tfidf }}
JOIN {{ topics }} ON topic = word
JOIN {{ submissions_score_adjusted }} ON id = submission_id
WHERE score_adjusted IS NOT NULL
QUALIFY rank_no <= 20
