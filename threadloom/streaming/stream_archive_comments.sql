WITH winners AS (
    SELECT
        cells['id'] AS id, cells['name'] AS name, cells['archived']::BOOLEAN AS archived, cells['author'] AS author,
        cells['author_fullname'] AS author_fullname, cells['author_flair_text'] AS author_flair_text,
        cells['body'] AS body, cells['created']::BIGINT AS created, cells['created_utc']::BIGINT AS created_utc,
        cells['distinguished'] AS distinguished, cells['is_submitter']::BOOLEAN AS is_submitter,
        cells['link_id'] AS link_id, cells['parent_id'] AS parent_id, cells['permalink'] AS permalink,
        cells['score']::SMALLINT AS score, cells['ups']::SMALLINT AS ups, community
    FROM {{ winning_dump_lines }}
    WHERE record_type = 'comment'
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM raw_comments WHERE id NOT IN (SELECT id FROM winners)
