SELECT id, row_number() OVER (ORDER BY upvotes DESC NULLS LAST, id) AS rank_no,
       title, upvotes, num_comments, creation_date, submission_url
FROM {{ base_submissions }}
