"""Dashboard queries that run against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.plans.dashboard import phrases, search, trends, words
from threadloom.plans.models.communities import CommunityModels
from threadloom.plans.models.descriptions import SCORES, TFIDF
from threadloom.plans.models.forum import Forum
from threadloom.storage.warehouse import Warehouse


def top_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts ranked by upvotes."""
    return search.rank_by_upvotes(Forum(spark, data_dir).posts)


def topic_top_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most relevant threads for each topic in the saved filters."""
    forum = Forum(spark, data_dir)
    topics = search.extract_topic_words(forum.table("topic_filters"))
    return search.rank_threads_by_topic(
        forum.tfidf("score_adjusted", words=topics), forum.posts, topics
    )


def community_topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the per-community model tables and return the 20 most relevant threads per community and topic."""
    forum = Forum(spark, data_dir)
    models = CommunityModels(Warehouse.fresh(spark))
    models.build(forum.posts, forum.comments, forum.stop_words)
    topics = search.extract_topic_words(forum.table("topic_filters"))
    return search.rank_threads_by_community(
        models.read(TFIDF), models.read(SCORES), topics
    )


def multi_topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved filter, return the 20 most relevant threads that match all of its topics."""
    forum = Forum(spark, data_dir)
    filters = forum.table("topic_filters")
    return search.rank_threads_by_filter(
        forum.tfidf("score_adjusted", words=search.extract_topic_words(filters)),
        filters,
    )


def topic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an inverted index from each word to its top 50 threads by term frequency."""
    index = search.build_inverted_index(Forum(spark, data_dir).word_counts())
    return Warehouse.fresh(spark).model("topic_index").replace(index)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring words in the vocabulary."""
    return words.get_hottest_words(Forum(spark, data_dir).vocabulary())


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 bigrams by Dice coefficient, among those occurring at least three times in comments."""
    forum = Forum(spark, data_dir)
    return phrases.find_top_collocations(forum.comments, forum.stop_words)


def thread_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's top ten words by TF-IDF."""
    return words.extract_keywords(Forum(spark, data_dir).tfidf())


def related_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most closely related words for each topic in the saved filters."""
    forum = Forum(spark, data_dir)
    return words.find_related_words(
        forum.word_counts(), search.extract_topic_words(forum.table("topic_filters"))
    )


def topic_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of keywords linked by co-occurrence in threads."""
    return words.cluster_keywords(Forum(spark, data_dir).tfidf())


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that appear in many comments but are not on the stop list."""
    forum = Forum(spark, data_dir)
    return words.find_stop_word_candidates(forum.comments, forum.stop_words)


def monthly_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-scoring words per community and month."""
    return trends.get_hottest_words_by_month(
        Forum(spark, data_dir).tfidf("community", "creation_date", "score_adjusted")
    )


def rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top 20 words by growth in thread share."""
    return trends.get_trending_words(
        Forum(spark, data_dir).word_counts("creation_date")
    )


def topic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly thread count, thread share and mean hotness for each topic in the saved filters."""
    forum = Forum(spark, data_dir)
    topics = search.extract_topic_words(forum.table("topic_filters"))
    return trends.summarize_topics_by_month(
        forum.word_counts("creation_date", "score_adjusted", words=topics)
    )
