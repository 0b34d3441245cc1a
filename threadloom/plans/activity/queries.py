"""Entry points that compute the activity reports from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.plans.activity import replies, reports, sketches
from threadloom.plans.models.forum import Forum
from threadloom.storage.warehouse import Warehouse


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a daily activity time series for each community."""
    forum = Forum(spark, data_dir)
    return reports.summarize_by_day(forum.posts, forum.comments)


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one activity profile per author."""
    forum = Forum(spark, data_dir)
    return reports.summarize_by_author(forum.posts, forum.comments)


def flair_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize post volume, upvotes and hotness by community and flair."""
    return reports.summarize_by_flair(Forum(spark, data_dir).scores)


def link_domain_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize link post engagement by external domain."""
    forum = Forum(spark, data_dir)
    return reports.summarize_by_linked_domain(forum.posts, forum.comments)


def comment_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each post's reported comment count with its stored comments."""
    forum = Forum(spark, data_dir)
    return reports.reconcile_comment_counts(forum.posts, forum.comments)


def thread_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's first, median and last response times, counting only other users' comments."""
    forum = Forum(spark, data_dir)
    return reports.compute_response_times(forum.posts, forum.comments)


def reply_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment's depth and top-level ancestor."""
    return replies.compute_reply_tree_metrics(Forum(spark, data_dir).comments).select(
        "id", "submission_id", "depth", "top_id"
    )


def reply_subtree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the descendant count, height and subtree upvotes of each comment reachable from its post."""
    reachable = replies.compute_reply_tree_metrics(
        Forum(spark, data_dir).comments
    ).filter("top_id IS NOT NULL")
    return reachable.select(
        "id", "submission_id", "n_descendants", "height", "subtree_upvotes"
    )


def author_reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score author influence by running PageRank on the reply graph."""
    forum = Forum(spark, data_dir)
    return replies.compute_author_influence(forum.posts, forum.comments)


def approx_distinct_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the distinct vote and comment counts. The median is the cap used for hotness."""
    forum = Forum(spark, data_dir)
    return sketches.estimate_distinct_percentiles(
        {
            "post_upvotes": forum.posts.select("upvotes"),
            "post_comments": forum.posts.select("num_comments"),
            "comment_upvotes": forum.comments.select("upvotes"),
        }
    )


def approx_reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reply delay percentiles per community and month."""
    forum = Forum(spark, data_dir)
    return sketches.estimate_reply_delays(forum.posts, forum.comments)


def approx_distinct_commenters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct commenters by day, month and year from materialized daily sketches."""
    daily_sketches = sketches.build_daily_commenter_sketches(
        Forum(spark, data_dir).comments
    )
    return sketches.estimate_commenters_by_period(
        Warehouse.fresh(spark).model("daily_commenters").replace(daily_sketches)
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent comment words in each community."""
    forum = Forum(spark, data_dir)
    return sketches.estimate_frequent_words(forum.comments, forum.stop_words)
