SELECT submission_id,
       row_number() OVER (PARTITION BY submission_id ORDER BY round(tfidf, 9) DESC, word)::INTEGER AS rank_no,
       word, tfidf
FROM {{ thread_tfidf }}
QUALIFY rank_no <= 10
