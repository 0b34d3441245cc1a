"""Data skew handling: detect hot keys with too many rows for one task and process them separately."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr

# Row count above which a key is considered hot. This setting never affects results.
HOT_ROWS_SETTING = "spark.threadloom.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000

# Only the most frequent keys, up to this limit, are treated as hot, which bounds broadcast sizes.
# Any other key takes the regular path and accounts for at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 50_000

# Expected number of sampled rows for a key at the hot-key threshold. Determines the sampling fraction.
SAMPLES_PER_HOT_KEY = 100

Transform = Callable[[DataFrame], DataFrame]


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hot values of `keys`, or None if there are none. Reads only those columns and shuffles a sample."""
    return select_hot_keys(estimate_key_frequencies(rows, keys), keys)


def estimate_key_frequencies(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each key's `frequency` from a sample large enough to detect hot keys."""
    fraction = min(1.0, SAMPLES_PER_HOT_KEY / _get_hot_key_threshold(rows.sparkSession))
    sample = rows.select(*keys).sample(fraction, seed=0)
    return sample.groupBy(*keys).agg(expr(f"count(*) / {fraction}D AS frequency"))


def select_hot_keys(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Select the hot keys by `frequency`, if any, collecting them so that every consumer sees the same set."""
    above_threshold = frequencies.filter(
        f"frequency > {_get_hot_key_threshold(frequencies.sparkSession)}"
    )
    top_keys = (
        above_threshold.orderBy(desc("frequency")).limit(MAX_HOT_KEYS).select(*keys)
    )
    arrow_table = top_keys.toArrow()
    return (
        top_keys.sparkSession.createDataFrame(arrow_table, top_keys.schema)
        if arrow_table.num_rows
        else None
    )


def filter_hot_rows(rows: DataFrame, hot: DataFrame) -> DataFrame:
    """Return the rows with a hot key, using a null-safe broadcast semi join to avoid a shuffle."""
    return _join_hot_keys(rows, hot, "left_semi")


def exclude_hot_rows(rows: DataFrame, hot: DataFrame | None) -> DataFrame:
    """Return the rows whose key is not hot."""
    return rows if hot is None else _join_hot_keys(rows, hot, "left_anti")


def transform_with_skew_split(
    rows: DataFrame, hot: DataFrame | None, ordinary: Transform, large: Transform
) -> DataFrame:
    """Apply `large` to hot-key rows and `ordinary` to the rest, then union the results.

    `ordinary` may shuffle all rows of a key into one partition; `large` must not.
    """
    result = ordinary(exclude_hot_rows(rows, hot))
    return (
        result if hot is None else result.unionByName(large(filter_hot_rows(rows, hot)))
    )


def _join_hot_keys(rows: DataFrame, hot: DataFrame, how: str) -> DataFrame:
    broadcast_keys = broadcast(hot.toDF(*(f"_hot_{key}" for key in hot.columns)))
    return rows.join(
        broadcast_keys,
        expr(" AND ".join(f"{key} <=> _hot_{key}" for key in hot.columns)),
        how,
    )


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
