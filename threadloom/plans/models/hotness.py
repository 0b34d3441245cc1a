"""Hotness: an outlier-robust score from 0 to 1 that weights votes and replies equally."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from threadloom.operators import scaling
from threadloom.operators.joins import join_statistics
from threadloom.storage.scratch import materialize

POST_FEATURES = ("upvotes", "n_comments")
COMMENT_FEATURES = ("upvotes", "n_replies")


def fit_post_bounds(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the caps and scaling bounds for upvotes and comment counts, globally or per `by` group."""
    return scaling.fit_bounds(
        posts.withColumn("n_comments", col("num_comments")), POST_FEATURES, by
    )


def with_score(
    posts: DataFrame, bounds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join `bounds` and add `score_adjusted`, which is null if either count is null. Supports streaming input."""
    with_bounds = join_statistics(
        posts.withColumn("n_comments", col("num_comments")), bounds, by
    )
    return with_bounds.withColumn(
        "score_adjusted", scaling.average_scaled_features(POST_FEATURES)
    )


def score_posts(posts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Score all posts, globally or per `by` group, and include the intermediate scaling columns."""
    scalers = {
        "capped": scaling.capped,
        "rescaled": scaling.robust_scaled,
        "minmax": scaling.min_max_scaled,
    }
    scaled_columns = [
        scale(name).alias(f"{name}_{step}")
        for step, scale in scalers.items()
        for name in POST_FEATURES
    ]
    return with_score(posts, fit_post_bounds(posts, by), by).select(
        *posts.columns, *scaled_columns, "score_adjusted"
    )


def score_posts_within_community(posts: DataFrame) -> DataFrame:
    """Score each post relative to its own community, so that large communities don't dominate small ones."""
    scored = with_score(posts, fit_post_bounds(posts, ["community"]), ["community"])
    return scored.select(
        "id", "community", "upvotes_cap", "n_comments_cap", "score_adjusted"
    )


def score_comments(comments: DataFrame) -> DataFrame:
    """Score each comment by its upvotes and direct reply count."""
    reply_counts = (
        comments.filter("parent_id != id")
        .groupBy(col("parent_id").alias("id"))
        .agg(count("*").alias("n"))
    )
    features = materialize(
        comments.join(reply_counts, "id", "left").selectExpr(
            "id", "submission_id", "upvotes", "coalesce(n, 0) AS n_replies"
        )
    )
    with_bounds = join_statistics(
        features, scaling.fit_bounds(features, COMMENT_FEATURES)
    )
    return with_bounds.select(
        *features.columns,
        scaling.average_scaled_features(COMMENT_FEATURES).alias("score_adjusted"),
    )
