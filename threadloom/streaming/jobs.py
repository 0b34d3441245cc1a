"""Streaming jobs that read from a data folder. Rerunning a job on the same warehouse resumes from its checkpoint."""

from __future__ import annotations

from threadloom.plans.ingest.loader import seed_stores
from threadloom.plans.models.base import base_posts
from threadloom.sources.folder import DataFolder
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming import bursts, counts, enrichment, removals, stores
from threadloom.streaming.hotness import build_live_scores_job
from threadloom.streaming.runner import StreamJob


def upsert_submissions(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that upserts post fetches into the post store."""
    seed_stores(warehouse, data, SUBMISSIONS)
    return stores.build_fetch_ingest_job(
        warehouse, SUBMISSIONS, data.fetch_stream(SUBMISSIONS)
    )


def archive_comments(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that loads comments from archive dumps into the comment store."""
    seed_stores(warehouse, data, COMMENTS)
    return stores.build_dump_ingest_job(
        warehouse, COMMENTS, data.stream("archive_lines")
    )


def hourly_activity(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that counts new comments and active threads per community and hour."""
    return counts.hourly_activity(warehouse, data.fetch_stream(COMMENTS))


def topic_mentions(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that counts daily mentions of each saved topic."""
    return counts.build_topic_mentions_job(
        warehouse, data.fetch_stream(COMMENTS), data.table("topic_filters")
    )


def hotness(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that computes hotness scores for fetched posts, normalized against the stored posts."""
    return build_live_scores_job(
        warehouse, data.fetch_stream(SUBMISSIONS), base_posts(data.raw(SUBMISSIONS))
    )


def thread_bursts(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that detects bursts of comment activity in each thread."""
    return bursts.build_thread_bursts_job(warehouse, data.fetch_stream(COMMENTS))


def comment_removals(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that detects when previously readable comments are deleted or removed."""
    return removals.build_comment_removals_job(
        warehouse, data.fetch_stream(COMMENTS), data.raw(COMMENTS)
    )


def comments_with_posts(warehouse: Warehouse, data: DataFolder) -> StreamJob:
    """Build a job that joins each fetched comment to its stored or fetched post."""
    comments = data.fetch_stream(COMMENTS)
    posts = data.fetch_stream(SUBMISSIONS)
    return enrichment.build_comment_enrichment_job(
        warehouse, comments, posts, data.raw(SUBMISSIONS)
    )
