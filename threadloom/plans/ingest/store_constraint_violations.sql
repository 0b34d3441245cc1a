WITH checks AS (
    SELECT 'submissions' AS table_name, fetch_id, id, unnest([
        {'column_name': 'id', 'broken_rule': 'not_null', 'broken': id IS NULL},
        {'column_name': 'name', 'broken_rule': 'not_null', 'broken': name IS NULL},
        {'column_name': 'score', 'broken_rule': 'range', 'broken': score NOT BETWEEN -32768 AND 32767},
        {'column_name': 'ups', 'broken_rule': 'range', 'broken': ups NOT BETWEEN -32768 AND 32767},
        {'column_name': 'num_comments', 'broken_rule': 'range', 'broken': num_comments NOT BETWEEN -32768 AND 32767},
        {'column_name': 'num_crossposts', 'broken_rule': 'range',
         'broken': num_crossposts NOT BETWEEN -32768 AND 32767},
        {'column_name': 'subreddit_subscribers', 'broken_rule': 'range',
         'broken': subreddit_subscribers NOT BETWEEN -2147483648 AND 2147483647},
        {'column_name': 'upvote_ratio', 'broken_rule': 'range',
         'broken': NOT isfinite(upvote_ratio) OR abs(upvote_ratio) >= 9.995::DOUBLE}
    ], recursive := true)
    FROM submission_fetches
    UNION ALL
    SELECT 'comments', fetch_id, id, unnest([
        {'column_name': 'id', 'broken_rule': 'not_null', 'broken': id IS NULL},
        {'column_name': 'name', 'broken_rule': 'not_null', 'broken': name IS NULL},
        {'column_name': 'link_id', 'broken_rule': 'not_null', 'broken': link_id IS NULL},
        {'column_name': 'parent_id', 'broken_rule': 'not_null', 'broken': parent_id IS NULL},
        {'column_name': 'score', 'broken_rule': 'range', 'broken': score NOT BETWEEN -32768 AND 32767},
        {'column_name': 'ups', 'broken_rule': 'range', 'broken': ups NOT BETWEEN -32768 AND 32767}
    ], recursive := true)
    FROM comment_fetches
)
SELECT DISTINCT table_name, fetch_id, column_name, broken_rule, id AS record_id FROM checks WHERE broken
