SELECT row_number() OVER (ORDER BY word_score DESC, word)::INTEGER AS rank_no, word, docs_with_word, word_score
FROM {{ dim_words }}
WHERE word_score IS NOT NULL
QUALIFY rank_no <= 100
