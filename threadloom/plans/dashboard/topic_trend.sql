WITH dated AS (
    SELECT submission_id, word, score_adjusted, date_trunc('month', creation_date)::DATE AS month_start
    FROM {{ thread_terms }} JOIN {{ submissions_score_adjusted }} ON id = submission_id
), months AS (
    SELECT date_trunc('month', creation_date)::DATE AS month_start, count(*) AS total
    FROM {{ corpus_exclusion_report }} JOIN {{ base_submissions }} ON id = submission_id
    WHERE status = 'included'
    GROUP BY ALL
)
SELECT topic, month_start, count(*) AS n_threads, count(*) / total AS thread_share, avg(score_adjusted) AS mean_score
FROM dated
JOIN {{ topics }} ON topic = word
JOIN months USING (month_start)
GROUP BY topic, month_start, total
