"""Publish full snapshots of the stores as plain tables for the models and other teams to read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from threadloom.session import run_concurrently
from threadloom.sources.records import RECORD_TYPES, RecordType
from threadloom.storage.warehouse import Warehouse


def publish(warehouse: Warehouse, tables: Mapping[RecordType, DataFrame]) -> None:
    """Publish a full snapshot of each table, overwriting the previous one. No shuffle is required."""
    writes = [
        partial(warehouse.published(record).replace, df)
        for record, df in tables.items()
    ]
    run_concurrently(warehouse.spark, *writes)


def publish_stores(warehouse: Warehouse) -> None:
    """Publish the current snapshot of both stores."""
    publish(
        warehouse, {record: warehouse.store(record).read() for record in RECORD_TYPES}
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute row, upvote and character totals and the time range per table and community from published data."""

    def read_published(record: RecordType) -> DataFrame:
        table_exprs = [
            f"'{record.name}' AS table_name",
            f"{record.text_column} AS text",
        ]
        return (
            warehouse.published(record)
            .read()
            .selectExpr(*table_exprs, "community", "ups", "created_utc")
        )

    return (
        reduce(DataFrame.unionByName, map(read_published, RECORD_TYPES))
        .groupBy("table_name", "community")
        .agg(
            expr("count(*) AS n_rows"),
            expr("coalesce(sum(ups), 0) AS total_ups"),
            expr("coalesce(sum(length(text)), 0) AS total_chars"),
            expr("timestamp_seconds(min(created_utc)) AS first_created"),
            expr("timestamp_seconds(max(created_utc)) AS last_created"),
        )
    )
