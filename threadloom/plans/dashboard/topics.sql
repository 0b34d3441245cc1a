-- The topics of the saved filters.
SELECT DISTINCT lower(topic) AS topic FROM topic_filters WHERE topic IS NOT NULL
