WITH RECURSIVE tags AS (
    SELECT submission_id, word, count(*) OVER (PARTITION BY word) AS n_threads FROM {{ thread_keywords }}
), links AS (
    SELECT a.word, b.word AS other
    FROM tags a
    JOIN tags b ON b.submission_id = a.submission_id AND b.word != a.word
    GROUP BY a.word, b.word, a.n_threads, b.n_threads
    HAVING count(*) >= 2 AND 50 * count(*) >= a.n_threads + b.n_threads - count(*)
), reached AS (
    -- A group's first word is smaller than all its neighbours, so only such words need to set out.
    SELECT word AS start, word FROM links GROUP BY word HAVING word < min(other)
    UNION
    SELECT start, other FROM reached JOIN links USING (word) WHERE other > start
), members AS (
    SELECT word, min(start) AS group_word FROM reached GROUP BY word
)
SELECT word, n_links, group_word, count(*) OVER (PARTITION BY group_word) AS group_size
FROM members
JOIN (SELECT word, count(*) AS n_links FROM links GROUP BY word) USING (word)
