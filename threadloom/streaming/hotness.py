"""Streaming hotness scores for fetched posts, normalized against the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from threadloom.plans.models.hotness import fit_post_bounds, with_score
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.runner import StreamJob


def build_live_scores_job(
    warehouse: Warehouse, post_fetches: DataFrame, stored_posts: DataFrame
) -> StreamJob:
    """Build a job that tracks each post's latest and peak hotness scores.

    Normalization bounds are fitted on the `stored_posts` base model on the first run and persisted.
    Later runs reuse them so that scores stay comparable as the store changes.
    """
    bounds_model = warehouse.model("hotness_bounds")
    bounds = (
        bounds_model.read()
        if bounds_model.exists()
        else bounds_model.replace(fit_post_bounds(stored_posts))
    )
    fetched_posts = post_fetches.filter("name IS NOT NULL").selectExpr(
        "name AS submission_id", "fetch_id", "ups AS upvotes", "num_comments"
    )
    scores = (
        with_score(fetched_posts, bounds)
        .groupBy("submission_id")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            max_by("score_adjusted", "fetch_id").alias("score_adjusted"),
            F.max("score_adjusted").alias("peak_score"),
        )
    )
    table = warehouse.table("streams/hotness", ["submission_id"], scores.schema)
    return StreamJob(warehouse, "hotness", scores, table.upsert, table.read)
