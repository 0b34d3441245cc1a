-- How often each word that is no stop word occurs in each thread that the TF-IDF model includes.
WITH texts AS (
    SELECT name AS submission_id, unnest([title, selftext]) AS text FROM raw_submissions
    UNION ALL
    SELECT link_id, body FROM {{ readable_comments }}
)
SELECT submission_id, word, count(*) AS occurrences, n_tokens AS words_in_doc
FROM (SELECT submission_id, unnest(tokens) AS word FROM {{ tokenized_texts }})
JOIN {{ corpus_exclusion_report }} USING (submission_id)
WHERE status = 'included' AND word NOT IN (SELECT word FROM stop_words)
GROUP BY submission_id, word, n_tokens
