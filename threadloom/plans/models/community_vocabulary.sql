SELECT community, word, docs_with_word, round(avg(tfidf * score_adjusted * docs_with_word), 3) AS word_score
FROM {{ community_weights }}
GROUP BY ALL
