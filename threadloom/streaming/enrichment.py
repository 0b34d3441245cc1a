"""Enrich comments with their posts, regardless of arrival order or delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_earliest_per_key
from threadloom.operators.sizes import materialize_unless_small
from threadloom.storage.scratch import materialize
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.runner import MIN_FETCH_ID, StreamJob

POST_COLUMNS = (
    "name AS submission_id",
    "title",
    "link_flair_text",
    "timestamp_seconds(created_utc) AS post_created",
)
POSTS_SCHEMA = "submission_id string, title string, link_flair_text string, post_created timestamp, post_fetch_id long"
JOINED_SCHEMA = f"comment_id string, post_source string, {POSTS_SCHEMA}"
POST = ["submission_id"]
PAIR = ["submission_id", "comment_id"]


def build_comment_enrichment_job(
    warehouse: Warehouse,
    comment_fetches: DataFrame,
    post_fetches: DataFrame,
    stored_posts: DataFrame,
) -> StreamJob:
    """Build a job that maintains one enriched row per (post, comment) pair.

    The stored post takes precedence, followed by its earliest fetch. With neither, `post_source` is `missing`.

    Spark's stream-stream outer join stops matching at the watermark and cannot update emitted rows.
    Instead, this job writes a comment immediately and updates it when its post, or an earlier fetch of
    that post, arrives. Both tables are sorted by thread, and `stored_posts` is read only on the first run.
    """
    events = (
        comment_fetches.filter("name IS NOT NULL AND link_id IS NOT NULL")
        .selectExpr("name AS comment_id", "link_id AS submission_id")
        .unionByName(
            post_fetches.filter("name IS NOT NULL").selectExpr(
                *POST_COLUMNS, "fetch_id AS post_fetch_id"
            ),
            allowMissingColumns=True,
        )
    )
    posts_table = warehouse.table("streams/first_known_posts", POST, POSTS_SCHEMA)
    joined_table = warehouse.table("streams/comments_with_posts", PAIR, JOINED_SCHEMA)
    if not posts_table.exists():
        posts_table.replace(
            stored_posts.selectExpr(*POST_COLUMNS).withColumn(
                "post_fetch_id", lit(MIN_FETCH_ID)
            )
        )
    is_stored = col("post_fetch_id") == MIN_FETCH_ID
    source = when(is_stored, "store").when(~is_stored, "stream").otherwise("missing")

    def write_batch(batch_df: DataFrame) -> None:
        batch_events = materialize(batch_df, warehouse.spark)
        fetched_posts = batch_events.filter("comment_id IS NULL").drop("comment_id")
        new_posts = materialize_unless_small(
            get_earliest_per_key(fetched_posts, POST, "post_fetch_id")
        )
        posts_table.upsert(new_posts, unless="old.post_fetch_id <= new.post_fetch_id")

        posts = materialize(
            posts_table.read(matching=batch_events.select(POST).distinct())
        )
        updated_post_ids = posts.join(
            new_posts, [*POST, "post_fetch_id"], "left_semi"
        ).select(POST)
        stale_keys = joined_table.read(matching=updated_post_ids).select(PAIR)
        keys = (
            batch_events.filter("comment_id IS NOT NULL")
            .select(PAIR)
            .union(stale_keys)
            .distinct()
        )
        joined_table.upsert(
            lookup_join(materialize_unless_small(keys), posts, POST, "left").withColumn(
                "post_source", source
            )
        )

    def read_result() -> DataFrame:
        return joined_table.read().select(
            "comment_id",
            *POST,
            "post_source",
            "title",
            "link_flair_text",
            "post_created",
        )

    return StreamJob(warehouse, "comments_with_posts", events, write_batch, read_result)
