WITH winners AS (
    SELECT
        cells['id'] AS id, cells['name'] AS name, cells['archived']::BOOLEAN AS archived, cells['author'] AS author,
        cells['author_fullname'] AS author_fullname, cells['author_flair_text'] AS author_flair_text,
        cells['created']::BIGINT AS created, cells['created_utc']::BIGINT AS created_utc, cells['domain'] AS domain,
        cells['is_self']::BOOLEAN AS is_self, cells['link_flair_text'] AS link_flair_text,
        cells['link_flair_type'] AS link_flair_type, cells['num_comments']::SMALLINT AS num_comments,
        cells['num_crossposts']::SMALLINT AS num_crossposts, cells['permalink'] AS permalink,
        cells['score']::SMALLINT AS score, cells['ups']::SMALLINT AS ups,
        cells['upvote_ratio']::DECIMAL(3, 2) AS upvote_ratio, cells['selftext'] AS selftext,
        cells['subreddit_subscribers']::INTEGER AS subreddit_subscribers, cells['title'] AS title,
        cells['url'] AS url, community
    FROM {{ winning_dump_lines }}
    WHERE record_type = 'submission'
)
SELECT * FROM winners
UNION ALL BY NAME
SELECT * FROM raw_submissions WHERE id NOT IN (SELECT id FROM winners)
