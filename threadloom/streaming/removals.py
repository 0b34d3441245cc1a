"""Detect previously readable comments that were later fetched as deleted or removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from threadloom.functions.text import DELETED, DELETION_MARKERS, REMOVED, has_marker
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_earliest_per_key
from threadloom.operators.sizes import materialize_unless_small
from threadloom.session import run_concurrently
from threadloom.storage.scratch import materialize
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.runner import MIN_FETCH_ID, StreamJob

REMOVALS_SCHEMA = "id string, fetch_id bigint, submission_id string, noticed_at timestamp, marker string"


def build_comment_removals_job(
    warehouse: Warehouse, comment_fetches: DataFrame, stored_comments: DataFrame
) -> StreamJob:
    """Build a job that records each comment's first removal.

    A removal is a tombstone (a fetch with a deletion marker) that follows a readable version, either in
    `stored_comments` or in an earlier fetch. Fetches can arrive out of order, so two state tables track
    the tombstones and each ID's first readable fetch, and every micro-batch re-evaluates the IDs it
    contains. Comment bodies are not persisted, and `stored_comments` is read only on the first run.
    """
    marker = when(has_marker("body", [DELETED]), "deleted").when(
        has_marker("body", [REMOVED]), "removed"
    )
    events = comment_fetches.filter("id IS NOT NULL AND body IS NOT NULL").select(
        "id",
        "fetch_id",
        col("link_id").alias("submission_id"),
        col("fetched_at").alias("noticed_at"),
        marker.alias("marker"),
    )
    readable_table = warehouse.table(
        "streams/first_readable", ["id"], "id string, first_readable bigint"
    )
    tombstones_table = warehouse.table(
        "streams/gone_fetches", ["id", "fetch_id"], REMOVALS_SCHEMA
    )
    removals_table = warehouse.table(
        "streams/comment_removals", ["id"], REMOVALS_SCHEMA
    )
    if not readable_table.exists():
        readable_comments = stored_comments.filter(
            ~has_marker("body", DELETION_MARKERS)
        )
        readable_table.replace(
            readable_comments.select("id", lit(MIN_FETCH_ID).alias("first_readable"))
        )

    def write_batch(batch_df: DataFrame) -> None:
        fetches = materialize(batch_df, warehouse.spark)
        first_readable = (
            fetches.filter("marker IS NULL")
            .groupBy("id")
            .agg(F.min("fetch_id").alias("first_readable"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: readable_table.upsert(
                first_readable, unless="old.first_readable <= new.first_readable"
            ),
            lambda: tombstones_table.upsert(
                fetches.filter("marker IS NOT NULL").dropDuplicates(
                    tombstones_table.key
                ),
                unless="true",
            ),
        )
        candidates = materialize_unless_small(
            tombstones_table.read(matching=fetches.select("id").distinct())
        )
        readable_lookup = materialize_unless_small(
            readable_table.read(matching=candidates.select("id").distinct())
        )
        removals = lookup_join(candidates, readable_lookup, "id").filter(
            "first_readable < fetch_id"
        )
        removals_table.upsert(
            get_earliest_per_key(
                removals.select(candidates.columns), ["id"], "fetch_id"
            )
        )

    return StreamJob(
        warehouse, "comment_removals", events, write_batch, removals_table.read
    )
