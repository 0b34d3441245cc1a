"""Size-based partitioning and materialization helpers. Sizes come from plan statistics, without running a job."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame

from threadloom.storage.scratch import materialize

# Target input file bytes per sort or aggregation task. The resulting rows can take up to fifty
# times as much memory. This setting never affects results.
PARTITION_BYTES_SETTING = "spark.threadloom.portionBytes"
DEFAULT_PARTITION_BYTES = 4 * 2**20

# Untokenized records expand only about sixfold in memory, so their partitions can be this many times larger.
RECORD_PARTITION_SIZE_FACTOR = 8

# Spark sizes scan partitions by bytes, and Parquet stores a narrow row in only 3-4 bytes. The file open
# cost limits a task to 32 files by default, so this cap on rows per file limits it to two million rows.
NARROW_WRITE_OPTIONS = {"maxRecordsPerFile": str(2**16)}


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the size shown by `explain("cost")`, which is accurate for scans and an overestimate after joins."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, which joins do not inflate. Sources of unknown size are skipped."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    default_size = _get_sql_conf(rows).defaultSizeInBytes()
    return sum(size for size in sizes if size < default_size)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def materialize_unless_small(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to give Spark accurate size statistics, unless it is already small enough to broadcast."""
    return rows if fits_broadcast(rows) else materialize(rows)


def repartition_small_input(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition across all cores if the input is too small to produce one file split per core.

    Useful before expensive per-row work. Larger inputs are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = _get_sql_conf(rows).filesOpenCostInBytes()
    return (
        rows.repartition(cores, *by)
        if estimate_size_bytes(rows) < cores * min_split_bytes
        else rows
    )


def in_portions(rows: DataFrame, *by: str, growth: float = 1) -> DataFrame:
    """Repartition on `by` ahead of an aggregation, sort or join, scaling the partition count with input size.

    The downstream step reuses this shuffle. Its own shuffle would be capped at the session's partition
    count and coalesced by compressed size. Inputs small enough for that are returned unchanged.
    `growth` is the fan-out factor: the number of `rows` per value in the source files, if more than one.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = growth * _estimate_input_partitions(rows)
    if target_partitions <= min(cores, _get_sql_conf(rows).numShufflePartitions()):
        return rows
    return rows.repartition(ceil(target_partitions / cores) * cores, *by)


def estimate_record_partitions(df: DataFrame) -> int | None:
    """Estimate the partitions needed to sort or group whole records, or return None if the session has enough."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    target_partitions = _estimate_input_partitions(df) / RECORD_PARTITION_SIZE_FACTOR
    return (
        ceil(target_partitions / cores) * cores
        if target_partitions > _get_sql_conf(df).numShufflePartitions()
        else None
    )


def materialize_narrow(rows: DataFrame) -> DataFrame:
    """Materialize many narrow rows, such as one per document and word, in small files to limit rows per scan task."""
    return materialize(rows, options=NARROW_WRITE_OPTIONS)


def _estimate_input_partitions(rows: DataFrame) -> float:
    return estimate_input_bytes(rows) / int(
        rows.sparkSession.conf.get(
            PARTITION_BYTES_SETTING, str(DEFAULT_PARTITION_BYTES)
        )
    )


def _get_sql_conf(rows: DataFrame):
    """Return the session's JVM SQLConf, which parses sizes such as "10MB" into bytes."""
    return rows.sparkSession._jsparkSession.sessionState().conf()
