"""Data quality checks. Each returns one row with `n_rows` and `n_failures`, even for an empty table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from threadloom.operators.sizes import estimate_record_partitions
from threadloom.operators.skew import transform_with_skew_split, find_hot_keys


class DataTestFailure(Exception):
    """Raised when data violates a constraint that must hold for processing to continue."""


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Count the non-null values that appear in more than one row."""
    return _aggregate_by_key(df.select(col(column).alias("value")), "value").selectExpr(
        "coalesce(sum(n), 0) AS n_rows",
        "count_if(value IS NOT NULL AND n > 1) AS n_failures",
    )


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Count the rows where `column` is null."""
    return df.agg(
        F.count("*").alias("n_rows"), count_if(col(column).isNull()).alias("n_failures")
    )


def check_relationship(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Count the rows whose non-null foreign key has no parent row. Pre-aggregates so a hot key joins as one row."""
    parent_keys = _count_by_value(parent_df, parent_column).selectExpr(
        "value", "true AS is_known"
    )
    return (
        _count_by_value(df, column)
        .join(parent_keys, "value", "left")
        .selectExpr(
            "coalesce(sum(n), 0) AS n_rows",
            "coalesce(sum(n) FILTER (WHERE value IS NOT NULL AND is_known IS NULL), 0) AS n_failures",
        )
    )


def combine_test_results(tests: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per named test, with a `passed` flag. A failure doesn't stop the other tests."""
    named_results = [
        test.select(lit(name).alias("test_name"), "*") for name, test in tests.items()
    ]
    return reduce(DataFrame.unionByName, named_results).withColumn(
        "passed", col("n_failures") == 0
    )


def count_key_violations(
    df: DataFrame, key: str, required_columns: Sequence[str]
) -> dict[str, int]:
    """Count duplicate primary keys and nulls in each required column in one pass. Zero counts are omitted."""
    null_count_exprs = [
        f"count_if({name} IS NULL) AS {name}_null" for name in required_columns
    ]
    totals = _aggregate_by_key(df, key, *null_count_exprs).selectExpr(
        f"count_if({key} IS NOT NULL AND n > 1) AS {key}_repeated",
        *(f"sum({name}_null) AS {name}_null" for name in required_columns),
    )
    return {rule: count for rule, count in totals.first().asDict().items() if count}


def _aggregate_by_key(df: DataFrame, key: str, *agg_exprs: str) -> DataFrame:
    """Compute the row count `n` and any additional `agg_exprs` for each value of a nearly unique `key`.

    A task holds aggregation state for almost every input row, so the partition count scales with the
    table size. Hot keys, such as null in a faulty load, are partially aggregated before the shuffle.
    """

    def aggregate(subset: DataFrame) -> DataFrame:
        return subset.groupBy(key).agg(F.count("*").alias("n"), *map(expr, agg_exprs))

    if n_partitions := estimate_record_partitions(df):
        return transform_with_skew_split(
            df,
            find_hot_keys(df, [key]),
            lambda subset: aggregate(subset.repartition(n_partitions, key)),
            aggregate,
        )
    return aggregate(df)


def _count_by_value(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(col(column).alias("value")).agg(F.count("*").alias("n"))
