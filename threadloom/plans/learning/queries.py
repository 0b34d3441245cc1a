"""Machine learning jobs that train models on a data folder and save them to a fresh warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadloom.plans.learning import predictions, themes
from threadloom.plans.models.forum import Forum
from threadloom.storage.tables import empty_table
from threadloom.storage.warehouse import Warehouse


def similar_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five similar threads for each thread."""
    return themes.find_similar_threads(Forum(spark, data_dir).tfidf(reused=True))


def thread_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each thread to one of twelve clusters, and write the cluster sizes and top words to a table."""
    clusters = themes.cluster_threads(Forum(spark, data_dir).tfidf(reused=True))
    Warehouse.fresh(spark).model("cluster_summaries").replace(clusters.summaries)
    return clusters.threads


def topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the topic model, write its two output tables, and return their union.

    Rows whose `part` is topic_word hold a word (`member`) and its weight in the topic. Rows whose
    `part` is thread_topic hold a thread and the topic's share of it.
    """
    warehouse = Warehouse.fresh(spark)
    topics = themes.fit_topic_model(
        Forum(spark, data_dir).tfidf(reused=True), warehouse.trained("topics")
    )
    topic_words = warehouse.model("topic_words").replace(topics.summaries)
    thread_topics = warehouse.model("thread_topics").replace(topics.threads)
    return topic_words.selectExpr(
        "'topic_word' AS part", "topic_no", "word AS member", "weight"
    ).unionByName(
        thread_topics.selectExpr(
            "'thread_topic' AS part",
            "topic_no",
            "submission_id AS member",
            "share AS weight",
        )
    )


def flair_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a flair for every post outside the training set: later posts and those without a flair."""
    posts = Forum(spark, data_dir).posts
    model_table = Warehouse.fresh(spark).table("trained/flair")
    if not predictions.train_flair_model(
        posts.filter(predictions.is_flair_training_post()), model_table
    ):
        schema = "submission_id string, actual_flair string, predicted_flair string, confidence double"
        return empty_table(spark, schema)
    return predictions.suggest_flair(
        posts.filter(~predictions.is_flair_training_post()), model_table
    )


def hotness_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual hotness of posts created on or after the training cutoff."""
    scores = Forum(spark, data_dir).scores
    saved_model = Warehouse.fresh(spark).trained("hotness")
    if not predictions.train_hotness_model(
        scores.filter(predictions.is_before(predictions.TRAINING_CUTOFF)), saved_model
    ):
        return empty_table(
            spark, "submission_id string, score_adjusted double, predicted_score double"
        )
    holdout_posts = scores.filter(col("creation_date") >= predictions.TRAINING_CUTOFF)
    return predictions.predict_hotness(holdout_posts, saved_model, "score_adjusted")
