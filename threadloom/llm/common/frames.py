"""DataFrame helpers for normalising inputs and cleaning up intermediate data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from threadloom.storage.scratch import materialize, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet options for multi-megabyte rows. Small row groups limit writer and reader buffer sizes.
WIDE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(4 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, replacing nulls with empty values."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def sanitise_text() -> Column:
    """Return `text` with nulls as empty strings and invalid UTF-8 replaced, as Arrow's string functions require."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns into a 128-bit join or grouping key. A 64-bit hash would collide across billions of rows."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def compute_num_partitions(
    spark: SparkSession, total_size: int | None, max_partition_size: int
) -> int:
    """Return a partition count high enough to stay within `max_partition_size` and keep every core busy."""
    return max(
        ceil((total_size or 0) / max_partition_size),
        4 * spark.sparkContext.defaultParallelism,
    )


@contextmanager
def working_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Limit disk usage across a block of expensive steps. Yield a function that materializes the final result.

    Each step's shuffle files are deleted as soon as it is materialized; Spark would otherwise keep them
    until garbage collection. All materialized tables except the result are deleted on exit.
    """
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope() as keep:
            yield lambda df: keep(materialize(df))
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
