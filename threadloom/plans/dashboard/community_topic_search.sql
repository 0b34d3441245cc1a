SELECT
    community, topic,
    row_number() OVER (PARTITION BY community, topic
        ORDER BY round(tfidf * score_adjusted, 9) DESC, submission_id)::INTEGER AS rank_no,
    submission_id, title, docs_with_word, tfidf, score_adjusted, tfidf * score_adjusted AS relevance
FROM {{ community_weights }}
JOIN {{ topics }} ON topic = word
JOIN (SELECT name, title FROM raw_submissions) ON name = submission_id
WHERE score_adjusted IS NOT NULL
QUALIFY rank_no <= 20
