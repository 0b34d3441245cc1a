SELECT community, p.link_flair_text, count(*) AS n_posts,
       count(*) / sum(count(*)) OVER (PARTITION BY community) AS post_share,
       median(ups::DOUBLE) AS median_upvotes, avg(score_adjusted) AS mean_score
FROM raw_submissions p
JOIN {{ submissions_score_adjusted }} s ON s.id = p.name
GROUP BY community, p.link_flair_text
