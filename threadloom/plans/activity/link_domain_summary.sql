SELECT
    lower(domain) AS domain,
    count(*) AS n_posts,
    count(DISTINCT author_fullname) AS n_authors,
    sum((SELECT count(*) FROM raw_comments c WHERE c.link_id = p.name))::BIGINT AS n_stored_comments,
    avg(ups) AS mean_upvotes,
    first(name ORDER BY ups DESC NULLS LAST, name) AS top_submission_id
FROM raw_submissions p
WHERE NOT is_self AND domain IS NOT NULL
GROUP BY lower(domain)
