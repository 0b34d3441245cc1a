-- The threads' TF-IDF and hotness, each within its own community.
WITH scores AS (SELECT id AS submission_id, community, score_adjusted FROM {{ community_score_adjusted }}), sizes AS (
    SELECT community, count(n_tokens) AS n_docs
    FROM {{ corpus_exclusion_report }} JOIN scores USING (submission_id) GROUP BY ALL
), terms AS (
    SELECT *, occurrences / words_in_doc AS tf, count(*) OVER (PARTITION BY community, word) AS docs_with_word
    FROM {{ thread_terms }} JOIN scores USING (submission_id) JOIN sizes USING (community)
)
SELECT *, tf * ln(n_docs / docs_with_word) AS tfidf FROM terms
