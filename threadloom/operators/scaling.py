"""Outlier-resistant scaling of integer features such as votes and reply counts.

Each feature is capped at the median of its distinct values, which is robust to outliers, and then
scaled. Fitting and transforming are separate steps, so bounds can be saved and applied to a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, expr, least


def fit_bounds(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `by` group (a single row if `by` is empty) with these columns for each feature `x`:

    x_low     its minimum value
    x_cap     the ceil(k/2)-th smallest of its k distinct values
    x_median  the median of its capped values, including duplicates
    x_spread  the interquartile range (IQR) of its capped values

    Nulls are ignored; a feature with no values has null bounds. Rows are first aggregated to a count
    per value, so all bounds are exact and a group's size is limited by its number of distinct values:
    at most 65,536 for a 16-bit column, and about sqrt(2n) for counts that sum to n.
    """
    stack_args = ", ".join(f"'{name}', cast({name} AS bigint)" for name in features)
    histogram = (
        df.selectExpr(*by, f"stack({len(features)}, {stack_args}) AS (feature, value)")
        .filter("value IS NOT NULL")
        .groupBy(*by, "feature", "value")
        .agg(count("*").alias("n"))
    )
    cap = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY value)").over(
        Window.partitionBy(*by, "feature")
    )
    capped_histogram = histogram.withColumn("value", least("value", cap.cast("long")))

    def build_bound_exprs(name: str) -> list[str]:
        filter_clause = f"FILTER (WHERE feature = '{name}')"
        data_type = df.schema[name].dataType.simpleString()
        quartiles = f"percentile(value, array(0.25, 0.5, 0.75), n) {filter_clause}"
        return [
            f"cast(min(value) {filter_clause} AS {data_type}) AS {name}_low",
            f"cast(max(value) {filter_clause} AS {data_type}) AS {name}_cap",
            f"({quartiles})[1] AS {name}_median",
            f"({quartiles})[2] - ({quartiles})[0] AS {name}_spread",
        ]

    return capped_histogram.groupBy(*by).agg(
        *(expr(bound) for name in features for bound in build_bound_exprs(name))
    )


def capped(feature: str) -> Column:
    """Clip the feature to its cap. Unlike `least`, this preserves nulls."""
    return expr(f"IF({feature} >= {feature}_cap, {feature}_cap, {feature})")


def robust_scaled(feature: str) -> Column:
    """Subtract the median from the capped feature and divide by the IQR. An IQR of 0 is treated as 1."""
    return (capped(feature) - col(f"{feature}_median")) / expr(
        f"IF({feature}_spread = 0, 1, {feature}_spread)"
    )


def min_max_scaled(feature: str) -> Column:
    """Scale the capped feature to [0, 1], or return 0 if the cap equals the minimum.

    Applying robust scaling first would have no effect, since it is linear. Values below the fitted
    minimum map to 0.
    """
    value, low, cap = (
        f"cast({name} AS double)"
        for name in (feature, f"{feature}_low", f"{feature}_cap")
    )
    return expr(f"""CASE WHEN {value} IS NULL OR {cap} IS NULL THEN NULL
                 WHEN {cap} = {low} OR {value} <= {low} THEN 0D
                 ELSE (least({value}, {cap}) - {low}) / ({cap} - {low}) END""")


def average_scaled_features(features: Sequence[str]) -> Column:
    """Return the mean of the min-max scaled features, or null if any of them is null."""
    return reduce(add, map(min_max_scaled, features)) / len(features)
