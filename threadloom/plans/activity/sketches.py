"""Fixed-size sketches with known error bounds, for metrics that are expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    trunc,
    xxhash64,
)

from threadloom.functions.text import (
    StopWords,
    is_readable_comment,
    tokens,
    remove_stop_words,
)
from threadloom.operators.sizes import repartition_small_input
from threadloom.plans.activity.replies import join_parents

# The relative rank error of quantile sketches is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# HyperLogLog with 2^14 registers has a standard error under 1% and takes at most 8 KB.
HLL_BITS = 14

# A frequent-items sketch of this size overcounts by at most 0.022% of all tokens and never undercounts.
# The 0.15% reporting threshold therefore includes every word at or above 0.2% and none below 0.1%.
MAX_TRACKED_WORDS = 10_000
MIN_REPORTED_SHARE = 0.0015

# Sketches are merged in two stages, with this many parallel buckets in the first.
MERGE_BUCKETS = 64


def estimate_distinct_percentiles(features: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate percentiles 0-100 of the distinct values in each named single-column DataFrame. Min and max are exact."""
    values = reduce(
        DataFrame.unionByName,
        (
            df.toDF("value").select(lit(name).alias("feature"), "value")
            for name, df in features.items()
        ),
    )
    inner_quantiles = ", ".join(f"{pct / 100}D" for pct in range(1, 100))
    return (
        values.filter("value IS NOT NULL")
        .distinct()
        .groupBy("feature")
        .agg(
            expr(
                f"""concat(array(min(value)), approx_percentile(value, array({inner_quantiles}), {QUANTILE_ACCURACY}),
                           array(max(value))) AS boundaries"""
            )
        )
        .selectExpr("feature", "posexplode(boundaries) AS (pct, boundary)")
    )


def estimate_reply_delays(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 reply delays in seconds per community, month and parent kind."""
    group_keys = ["community", "month_start", "parent_kind"]
    return (
        join_parents(posts, comments, "created_at_utc", "community", "creation_date")
        .withColumns(
            {
                "month_start": trunc("creation_date", "month"),
                "delay": expr(
                    "unix_seconds(created_at_utc) - unix_seconds(parent_created_at_utc)"
                ),
            }
        )
        .filter("delay >= 0")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_replies"),
            percentile_approx("delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("p"),
        )
        .selectExpr(
            *group_keys, "n_replies", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
        )
    )


def build_daily_commenter_sketches(comments: DataFrame) -> DataFrame:
    """Count comments with a known author and build an HLL sketch of those `authors` per community and UTC day."""
    # Hash first so that the sketch counts an empty author id, which it would otherwise skip.
    return (
        comments.filter("author_id IS NOT NULL AND creation_date IS NOT NULL")
        .groupBy("community", col("creation_date").alias("day"))
        .agg(
            count("*").alias("n_comments"),
            hll_sketch_agg(xxhash64("author_id"), HLL_BITS).alias("authors"),
        )
    )


def estimate_commenters_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct commenters per day, month and year by rolling up `build_daily_commenter_sketches` output."""
    periods = "stack(3, 'day', day, 'month', trunc(day, 'month'), 'year', trunc(day, 'year')) AS (grain, period_start)"
    return (
        daily_sketches.selectExpr("community", periods, "n_comments", "authors")
        .groupBy("community", "grain", "period_start")
        .agg(
            expr("sum(n_comments) AS n_comments"),
            expr("hll_sketch_estimate(hll_union_agg(authors)) AS n_authors"),
        )
    )


def estimate_frequent_words(comments: DataFrame, stop_words: StopWords) -> DataFrame:
    """Estimate each community's most frequent comment words using sketches that don't grow with the vocabulary."""
    readable_comments = repartition_small_input(
        comments.filter(is_readable_comment()).select("id", "community", "body"), "id"
    )
    words = readable_comments.select("community", explode(tokens("body")).alias("word"))
    top_k = int(1 / MIN_REPORTED_SHARE) * 2
    return (
        remove_stop_words(words, stop_words)
        .groupBy("community", (spark_partition_id() % MERGE_BUCKETS).alias("lane"))
        .agg(
            expr("count(*) AS n_tokens"),
            expr(f"approx_top_k_accumulate(word, {MAX_TRACKED_WORDS}) AS sketch"),
        )
        .groupBy("community")
        .agg(
            expr("sum(n_tokens) AS n_tokens"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_WORDS}) AS sketch"),
        )
        .selectExpr(
            "community", "n_tokens", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(f"count >= {MIN_REPORTED_SHARE} * n_tokens")
        .selectExpr("community", "item AS word", "count AS n_occurrences", "n_tokens")
    )
