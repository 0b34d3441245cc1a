"""Run each streaming job over all available files in a data folder, writing to a new warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.sources.folder import DataFolder
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming import jobs


def stream_upsert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post store after upserting the stream of post fetches."""
    return jobs.upsert_submissions(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()


def stream_archive_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comment store after ingesting the stream of dump lines."""
    return jobs.archive_comments(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of new comments and active threads per community and hour."""
    return jobs.hourly_activity(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()


def stream_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the comments and threads that mention each dashboard topic."""
    return jobs.topic_mentions(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()


def stream_hotness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and peak hotness scores for each fetched post."""
    return jobs.hotness(Warehouse.fresh(spark), DataFolder(spark, data_dir)).catch_up()


def stream_thread_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of comment activity in each thread."""
    return jobs.thread_bursts(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()


def stream_comment_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return previously readable comments that were later fetched as deleted or removed."""
    return jobs.comment_removals(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()


def stream_comments_with_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched comment joined to its post from the store or the post fetch stream."""
    return jobs.comments_with_posts(
        Warehouse.fresh(spark), DataFolder(spark, data_dir)
    ).catch_up()
