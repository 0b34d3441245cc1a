WITH fetches AS (
    SELECT DISTINCT id, fetch_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at,
           {'ups': ups, 'num_comments': num_comments, 'link_flair_text': link_flair_text, 'selftext': selftext} AS state
    FROM submission_fetches
    WHERE id IS NOT NULL
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetch_id) AS opens FROM fetches
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY id ORDER BY fetch_id)::INTEGER AS version_no FROM marked
), versions AS (
    SELECT id, version_no, state, arg_min(fetched_at, fetch_id) AS valid_from, count(*) AS n_fetches
    FROM numbered
    GROUP BY ALL
)
SELECT id, version_no, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, n_fetches,
       state.ups, state.num_comments, state.link_flair_text, state.selftext
FROM versions
