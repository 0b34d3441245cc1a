WITH RECURSIVE edges AS MATERIALIZED (
    SELECT c.author_fullname AS sender, p.author_fullname AS receiver, count(*) AS weight
    FROM raw_comments c
    JOIN {{ contributions }} p ON p.name = c.parent_id
    WHERE c.author_fullname != p.author_fullname
    GROUP BY ALL
), accounts AS MATERIALIZED (
    SELECT author_id, sum(received)::BIGINT AS n_received, sum(sent)::BIGINT AS n_sent, count(*) OVER () AS n
    FROM (
        SELECT sender AS author_id, 0 AS received, weight AS sent FROM edges
        UNION ALL
        SELECT receiver, weight, 0 FROM edges
    )
    GROUP BY author_id
), ranks AS (
    SELECT 0 AS iteration, author_id, n_sent, 1 / n AS influence FROM accounts
    UNION ALL
    SELECT previous.iteration + 1, a.author_id, a.n_sent, 0.15 / n + 0.85 * (coalesce(incoming, 0) + stranded / n)
    FROM accounts a
    JOIN (
        SELECT iteration, sum(CASE WHEN n_sent = 0 THEN influence ELSE 0 END) AS stranded FROM ranks GROUP BY iteration
    ) previous ON previous.iteration < 20
    LEFT JOIN (
        SELECT receiver, sum(influence * weight / n_sent) AS incoming
        FROM ranks JOIN edges ON sender = author_id GROUP BY receiver
    ) ON receiver = a.author_id
)
SELECT author_id, n_received, accounts.n_sent, influence FROM accounts JOIN ranks USING (author_id) WHERE iteration = 20
