"""Streaming ingestion into the post and comment stores, using the same rules as the batch loader.

These jobs need no streaming state: each stored row records its source fetch or dump line, and the
store ignores updates that are not newer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from threadloom.plans.ingest.loader import load_dump_lines, load_fetches
from threadloom.sources.records import RecordType
from threadloom.storage.scratch import materialize
from threadloom.storage.warehouse import Warehouse
from threadloom.streaming.runner import StreamJob


def build_fetch_ingest_job(
    warehouse: Warehouse, record_type: RecordType, fetches: DataFrame
) -> StreamJob:
    """Build a job that upserts a stream of fetches into a store. The result includes each row's `fetch_id`."""
    store = warehouse.store(record_type)
    store.create()

    def write_batch(batch_df: DataFrame) -> None:
        load_fetches(warehouse, record_type, materialize(batch_df, warehouse.spark))

    return StreamJob(
        warehouse,
        f"{record_type.name}_from_fetches",
        fetches,
        write_batch,
        lambda: store.read("fetch_id"),
    )


def build_dump_ingest_job(
    warehouse: Warehouse, record_type: RecordType, lines: DataFrame
) -> StreamJob:
    """Build a job that loads dump lines of one record type into its store as new files arrive."""
    store = warehouse.store(record_type)
    store.create()

    def write_batch(batch_df: DataFrame) -> None:
        load_dump_lines(warehouse, record_type, batch_df)

    return StreamJob(
        warehouse, f"{record_type.name}_from_dumps", lines, write_batch, store.read
    )
