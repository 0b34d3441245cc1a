"""Tests that skew-aware operators return the same rows as their standard equivalents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import get_physical_plan, table, collect_sorted_tuples
from threadloom.operators import skew
from threadloom.operators.joins import lookup_join, salted_join
from threadloom.operators.ranking import (
    get_latest_per_key,
    number_in_ranges,
    number_in_windows,
)


@pytest.fixture
def skewed(at_scale):
    keys = (
        ["hot"] * 120
        + ["unknown"] * 60
        + [None] * 40
        + [f"k{n % 30}" for n in range(90)]
    )
    return table(
        at_scale,
        "place int, key string",
        enumerate(random.Random(0).sample(keys, len(keys))),
    )


def test_find_hot_keys_returns_keys_above_threshold(skewed):
    assert collect_sorted_tuples(skew.find_hot_keys(skewed, ["key"])) == [
        (None,),
        ("hot",),
        ("unknown",),
    ]
    assert skew.find_hot_keys(skewed, ["place"]) is None


def test_sampling_detects_hot_key(spark):
    df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id % 500) AS key")
    assert collect_sorted_tuples(skew.find_hot_keys(df, ["key"])) == [(-1,)]


@pytest.mark.parametrize("most_hot_keys", [1, skew.MAX_HOT_KEYS])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(
    at_scale, skewed, monkeypatch, how, most_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most_hot_keys)
    lookup_df = table(
        at_scale,
        "key string, value int",
        [("hot", 1), ("k3", None), (None, 3), ("unused", 4)],
    )
    assert collect_sorted_tuples(
        lookup_join(skewed, lookup_df, "key", how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


def test_lookup_join_keeps_hot_key_spread_across_partitions(at_scale, skewed):
    joined_df = lookup_join(skewed, table(at_scale, "key string", [("hot",)]), "key")
    assert (
        max(
            n
            for _, n in collect_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 60
    )


def test_small_lookup_is_broadcast_without_shuffle(spark):
    plan = get_physical_plan(lookup_join(spark.range(10**9), spark.range(10), "id"))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("by", [["key"], []])
def test_range_numbering_matches_window_numbering(skewed, by):
    args = skewed.dropna(), by, [desc("place")], ["place"], ["place", "key"]
    expected_df = number_in_windows(*args)
    assert collect_sorted_tuples(
        number_in_ranges(*args), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_get_latest_per_key_deduplicates_and_preserves_nulls(spark):
    df = table(
        spark,
        "id string, sequence int, value string",
        [("a", 1, "old"), ("a", 2, None), ("a", 2, None)],
    )
    assert collect_sorted_tuples(get_latest_per_key(df, ["id"], "sequence")) == [
        ("a", 2, None)
    ]


def test_salted_join_matches_standard_join(at_scale):
    left_df = at_scale.range(600).selectExpr(
        "id", "nullif(least(id % 30, 9), 0) AS key"
    )
    right_df = at_scale.range(40).selectExpr(
        "id AS other_id", "nullif(id % 12, 0) AS key"
    )
    joined_df = salted_join(left_df, right_df, "key", rows_per_salt=50)
    assert collect_sorted_tuples(
        joined_df, "id", "other_id", "key"
    ) == collect_sorted_tuples(left_df.join(right_df, "key"), "id", "other_id", "key")
