"""Detect thread activity bursts by sessionizing recent comments with a one-hour inactivity gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, timestamp_seconds, when

from threadloom.functions.dates import SECONDS_PER_HOUR
from threadloom.storage.scratch import materialize
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.counts import deduplicate_stream, filter_recent_comments
from threadloom.streaming.runner import StreamJob

MAX_GAP_SECONDS = SECONDS_PER_HOUR
MIN_COMMENTS = 3

BURSTS_SCHEMA = "submission_id string, burst_start timestamp, burst_end timestamp, n_comments bigint"


def build_thread_bursts_job(
    warehouse: Warehouse, comment_fetches: DataFrame
) -> StreamJob:
    """Build a job that maintains the thread bursts table, including bursts that are still open.

    Spark's session windows require a watermark and would shuffle a busy thread to a single task.
    Instead, comments are bucketed into time slots of `MAX_GAP_SECONDS`. A slot cannot span two bursts,
    so the streaming state only needs its min timestamp, max timestamp and count. Each micro-batch
    recomputes the affected threads' bursts from their slots, so a late comment can merge two bursts.
    """
    thread_comments = filter_recent_comments(comment_fetches).filter(
        "link_id IS NOT NULL"
    )
    slot_counts = (
        deduplicate_stream(
            thread_comments.selectExpr("link_id AS submission_id", "id", "created_utc")
        )
        .groupBy(
            "submission_id", floor(col("created_utc") / MAX_GAP_SECONDS).alias("slot")
        )
        .agg(
            F.min("created_utc").alias("first"),
            F.max("created_utc").alias("last"),
            count("*").alias("n"),
        )
    )
    slots_table = warehouse.table(
        "streams/thread_slots", ["submission_id", "slot"], slot_counts.schema
    )
    bursts_table = warehouse.table(
        "streams/thread_bursts", ["submission_id", "burst_start"], BURSTS_SCHEMA
    )

    def write_batch(batch_df: DataFrame) -> None:
        updated_slots = materialize(batch_df, warehouse.spark)
        slots_table.upsert(updated_slots)
        thread_ids = updated_slots.select("submission_id").distinct()
        bursts = materialize(sessionize_slots(slots_table.read(matching=thread_ids)))
        bursts_table.upsert(
            bursts,
            deleted=bursts_table.read(matching=thread_ids).join(
                bursts, bursts_table.key, "left_anti"
            ),
        )

    return StreamJob(
        warehouse, "thread_bursts", slot_counts, write_batch, bursts_table.read
    )


def sessionize_slots(slots: DataFrame) -> DataFrame:
    """Merge each thread's time slots into bursts. A thread has at most one row per hour, which limits skew."""
    thread_window = Window.partitionBy("submission_id").orderBy("slot")
    new_burst_flag = when(
        col("first") - lag("last").over(thread_window) <= MAX_GAP_SECONDS, 0
    ).otherwise(1)
    return (
        slots.withColumn("opens_burst", new_burst_flag)
        .withColumn("burst_no", F.sum("opens_burst").over(thread_window))
        .groupBy("submission_id", "burst_no")
        .agg(
            timestamp_seconds(F.min("first")).alias("burst_start"),
            timestamp_seconds(F.max("last")).alias("burst_end"),
            F.sum("n").alias("n_comments"),
        )
        .filter(col("n_comments") >= MIN_COMMENTS)
        .drop("burst_no")
    )
