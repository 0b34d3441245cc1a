SELECT *, tf * idf AS tfidf
FROM (
    SELECT *, ln((SELECT count(n_tokens) FROM {{ corpus_exclusion_report }}) / docs_with_word) AS idf
    FROM (
        SELECT submission_id, word, occurrences / words_in_doc AS tf,
               count(*) OVER (PARTITION BY word) AS docs_with_word
        FROM {{ thread_terms }}
    )
)
