WITH dated AS (
    SELECT submission_id, word, date_trunc('month', creation_date)::DATE AS month_start
    FROM {{ thread_terms }} JOIN {{ base_submissions }} ON id = submission_id
    WHERE creation_date IS NOT NULL
), months AS (
    SELECT month_start, count(DISTINCT submission_id) AS total FROM dated GROUP BY ALL
), counts AS (
    SELECT month_start, word, count(*) AS n FROM dated GROUP BY ALL
), compared AS (
    SELECT c.month_start, c.word, c.n AS n_threads,
           coalesce(b.n, 0) AS n_threads_before, m.total, mb.total AS total_before
    FROM counts c
    JOIN months m ON m.month_start = c.month_start
    JOIN months mb ON mb.month_start = c.month_start - INTERVAL 1 MONTH
    LEFT JOIN counts b ON b.word = c.word AND b.month_start = mb.month_start
    WHERE c.n >= 3
)
SELECT
    month_start,
    row_number() OVER (PARTITION BY month_start
        ORDER BY (n_threads + 1) / (n_threads_before + 1) DESC, word)::INTEGER AS rank_no,
    word, n_threads, n_threads_before,
    ((n_threads + 1) / (total + 1)) / ((n_threads_before + 1) / (total_before + 1)) AS growth
FROM compared
QUALIFY rank_no <= 20
