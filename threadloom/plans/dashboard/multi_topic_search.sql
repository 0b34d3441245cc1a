WITH wanted AS (
    SELECT *, count(*) OVER (PARTITION BY filter_id) AS n_topics
    FROM (SELECT DISTINCT filter_id, lower(topic) AS word FROM topic_filters WHERE topic IS NOT NULL)
), matches AS (
    SELECT filter_id, submission_id, score_adjusted * sum(tfidf) AS relevance
    FROM wanted
    JOIN {{ thread_tfidf }} USING (word)
    JOIN {{ submissions_score_adjusted }} ON id = submission_id
    WHERE score_adjusted IS NOT NULL
    GROUP BY filter_id, submission_id, score_adjusted, n_topics
    HAVING count(*) = n_topics
)
SELECT
    filter_id,
    row_number() OVER (PARTITION BY filter_id ORDER BY round(relevance, 9) DESC, submission_id)::INTEGER AS rank_no,
    submission_id, relevance, count(*) OVER (PARTITION BY filter_id) AS n_matches
FROM matches
QUALIFY rank_no <= 20
