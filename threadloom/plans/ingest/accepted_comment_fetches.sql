-- The comment fetches that the store takes, in its columns and types.
SELECT
    id, name, archived, author.name AS author, author_fullname, author_flair_text, body, created, created_utc,
    distinguished, is_submitter, link_id, parent_id, permalink,
    try_cast(score AS SMALLINT) AS score, try_cast(ups AS SMALLINT) AS ups, community, fetch_id
FROM comment_fetches
WHERE fetch_id NOT IN (SELECT fetch_id FROM {{ store_constraint_violations }} WHERE table_name = 'comments')
