"""Ranking within groups of any size: latest row per key, top-k selection and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lag, lead, row_number, struct

from threadloom.storage.scratch import materialize

Ordering = Sequence[str | Column]


def get_latest_per_key(
    rows: DataFrame, key_columns: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the row with the highest `sequence_column` per key, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, key_columns, "max_by", sequence_column)


def get_earliest_per_key(
    rows: DataFrame, key_columns: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the row with the lowest `sequence_column` per key."""
    return _deduplicate_by_key(rows, key_columns, "min_by", sequence_column)


def get_top_k_per_group(
    rows: DataFrame, by: Sequence[str], order: Ordering, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with a 1-based `rank_no`.

    Spark rewrites the filter as a limit that each task applies before the shuffle (for `k` up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so a hot key shuffles only `k` rows per task.
    """
    rank_no = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return rows.withColumn("rank_no", rank_no).filter(f"rank_no <= {k}")


def get_top_k(rows: DataFrame, order: Ordering, k: int) -> DataFrame:
    """Return the top `k` rows of the table, with a 1-based `rank_no`. Each task emits at most `k` rows."""
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank_no", row_number().over(Window.orderBy(*order)))
    )


def number_in_windows(
    rows: DataFrame,
    by: Sequence[str],
    order: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based `position` and `group_size`, for groups small enough to sort in one task.

    The columns listed in `previous` and `following` are also fetched with lag and lead, as structs
    of those names that are null at group boundaries.
    """
    window = Window.partitionBy(*by).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {
        "position": row_number().over(window).cast("long"),
        "group_size": count("*").over(unbounded_window),
    }
    if previous:
        new_columns["previous"] = lag(struct(*previous)).over(window)
    if following:
        new_columns["following"] = lead(struct(*following)).over(window)
    return rows.withColumns(new_columns)


def number_in_ranges(
    rows: DataFrame,
    by: Sequence[str],
    order: Ordering,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Number rows like `number_in_windows`, for hot-key groups or, if `by` is empty, for an entire table.

    The rows are range-partitioned and sorted in parallel. A row's position is its position within its
    partition plus its group's row count in earlier partitions. The sorted partitions are materialized
    so that counting and numbering see the same boundaries across retries. The `by` columns must not
    contain nulls. `rows` is read twice, because Spark first samples it to choose the range boundaries.
    """
    ranges = materialize(
        rows.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    range_counts = ranges.groupBy(*by, "_range").agg(
        expr("min(_place) AS first"), expr("count(*) AS n")
    )
    window = Window.partitionBy(*by).orderBy("_range")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = range_counts.withColumns(
        {
            "so_far": F.sum("n").over(window),
            "group_size": F.sum("n").over(unbounded_window),
        }
    )
    offsets = totals.selectExpr(
        *by, "_range", "so_far - n - first + 1 AS _offset", "group_size"
    )
    # Safe to broadcast: the number of offsets is at most the number of ranges plus the number of hot keys.
    numbered = ranges.join(broadcast(offsets), [*by, "_range"]).selectExpr(
        *rows.columns, "_place + _offset AS position", "group_size"
    )
    result = numbered
    for name, columns, shift in (
        ("previous", previous, 1),
        ("following", following, -1),
    ):
        if columns:
            shifted = numbered.selectExpr(
                *by,
                f"position + {shift} AS position",
                f"struct({', '.join(columns)}) {name}",
            )
            result = result.join(shifted, [*by, "position"], "left")
    return result


def _deduplicate_by_key(
    rows: DataFrame, key_columns: Sequence[str], agg_function: str, sequence_column: str
) -> DataFrame:
    value_columns = ", ".join(name for name in rows.columns if name not in key_columns)
    deduplicated = rows.groupBy(*key_columns).agg(
        expr(f"{agg_function}(struct({value_columns}), {sequence_column}) AS _row")
    )
    return deduplicated.selectExpr(
        *(name if name in key_columns else f"_row.{name}" for name in rows.columns)
    )
