"""Running counts of distinct comments and threads, backed by Spark's state store.

Each micro-batch upserts cumulative totals for only the groups it changed, so writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, explode, expr

from threadloom.functions.dates import (
    SECONDS_PER_DAY,
    to_utc_date,
    truncate_to_utc_hour,
)
from threadloom.functions.text import is_readable_comment, tokens
from threadloom.operators.batches import distinct_within_batches
from threadloom.plans.dashboard.search import extract_topic_words
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.runner import StreamJob

# Comments older than this at fetch time are treated as historical refetches, not new activity.
MAX_COMMENT_AGE_SECONDS = 7 * SECONDS_PER_DAY


def filter_recent_comments(comment_fetches: DataFrame) -> DataFrame:
    """Return fetches of comments that have a non-null ID and were at most seven days old at fetch time."""
    is_recent = (
        f"fetched_at <= timestamp_seconds(created_utc + {MAX_COMMENT_AGE_SECONDS})"
    )
    return comment_fetches.filter(f"id IS NOT NULL AND {is_recent}")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Deduplicate a stream across all micro-batches.

    Rows are deduplicated locally first, since the state store would otherwise get all copies of a row in one task.
    """
    return df.mapInArrow(distinct_within_batches, df.schema).dropDuplicates()


def hourly_activity(warehouse: Warehouse, comment_fetches: DataFrame) -> StreamJob:
    """Build a job that counts new comments and active threads per community and UTC hour of comment creation."""
    comments = filter_recent_comments(comment_fetches).withColumn(
        "hour_start", truncate_to_utc_hour(col("created_utc"))
    )
    return _build_distinct_count_job(
        warehouse, "hourly_activity", comments, ["community", "hour_start"]
    )


def build_topic_mentions_job(
    warehouse: Warehouse, comment_fetches: DataFrame, topic_filters: DataFrame
) -> StreamJob:
    """Build a job that counts comments and threads mentioning each topic, per UTC date of comment creation.

    A mention in any readable version of a comment counts, even if it is later edited out or deleted.
    """
    words = comment_fetches.filter(
        expr("id IS NOT NULL AND created_utc IS NOT NULL") & is_readable_comment()
    ).select(
        "id",
        "link_id",
        to_utc_date(col("created_utc")).alias("mention_date"),
        explode(array_distinct(tokens("body"))).alias("word"),
    )
    mentions = words.join(extract_topic_words(topic_filters), "word").withColumnRenamed(
        "word", "topic"
    )
    return _build_distinct_count_job(
        warehouse, "topic_mentions", mentions, ["topic", "mention_date"]
    )


def _build_distinct_count_job(
    warehouse: Warehouse, name: str, comments: DataFrame, group_cols: list[str]
) -> StreamJob:
    """Build a job that counts distinct comments and threads per group.

    Structured Streaming does not support distinct aggregations, so IDs are deduplicated and then counted.
    The state holds one small entry per ID instead of a set per group, which spreads hot keys across partitions.
    """
    unpivoted_ids = comments.selectExpr(
        *group_cols, "stack(2, false, id, true, link_id) AS (is_thread, member)"
    )
    counts = (
        deduplicate_stream(unpivoted_ids.filter("member IS NOT NULL"))
        .groupBy(*group_cols)
        .agg(
            expr("count_if(NOT is_thread) AS n_comments"),
            expr("count_if(is_thread) AS n_threads"),
        )
    )
    table = warehouse.table(f"streams/{name}", group_cols, counts.schema)
    return StreamJob(warehouse, name, counts, table.upsert, table.read)
