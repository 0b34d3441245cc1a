WITH texts AS (SELECT name, community, body AS text FROM {{ readable_comments }})
SELECT word, count(DISTINCT name) AS n_comments, count(*) AS n_occurrences, count(DISTINCT community) AS n_communities,
       count(DISTINCT name) / (SELECT count(*) FROM texts) AS comment_share
FROM (SELECT name, community, unnest(tokens) AS word FROM {{ tokenized_texts }})
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
HAVING 100 * count(DISTINCT name) >= (SELECT count(*) FROM texts)
