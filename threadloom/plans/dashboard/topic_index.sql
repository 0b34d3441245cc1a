SELECT word, count(*) AS docs_with_word, list(
    {'submission_id': submission_id, 'occurrences': occurrences, 'words_in_doc': words_in_doc}
    ORDER BY occurrences / words_in_doc DESC, submission_id
)[:50] AS postings
FROM {{ thread_terms }}
GROUP BY word
