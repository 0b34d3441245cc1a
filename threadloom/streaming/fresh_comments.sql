-- The fetches of identified comments that were written at most seven days before.
SELECT * FROM comment_fetches WHERE id IS NOT NULL AND epoch_us(fetched_at) <= (created_utc + 7 * 86400) * 1000000
