-- The comments that are present, not gone and not by a bot.
SELECT * FROM raw_comments WHERE NOT regexp_matches(body, '(?i)\[deleted\]|\[removed\]|\*i am a bot')
