"""Tests for capping and feature scaling, using inputs small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests.support import table, collect_sorted_tuples
from threadloom.operators import scaling
from threadloom.operators.joins import join_statistics


def apply_scalers(spark, values, fitted_on=None) -> list[tuple]:
    """Return a (capped, robust-scaled, min-max scaled) tuple for each value, in input order."""
    input_df, train_df = (
        table(spark, "place int, x smallint", enumerate(dataset))
        for dataset in (values, fitted_on or values)
    )
    with_bounds_df = join_statistics(input_df, scaling.fit_bounds(train_df, ["x"]))
    scaled_columns = [
        scaler("x")
        for scaler in (scaling.capped, scaling.robust_scaled, scaling.min_max_scaled)
    ]
    return [
        row[1:]
        for row in collect_sorted_tuples(
            with_bounds_df.select("place", *scaled_columns)
        )
    ]


def test_cap_is_median_of_distinct_values(spark):
    assert apply_scalers(spark, [1, 2, 2, 3, 10, None]) == [
        (1, -1, 0),
        *[(2, 0, 1)] * 4,
        (None, None, None),
    ]


def test_quartiles_include_duplicates_and_interpolate(spark):
    robust_scaled = [row[1] for row in apply_scalers(spark, [0, 0, 4, 8, 50, 90])]
    assert robust_scaled == pytest.approx(
        [(value - 6) / (8 - 1) for value in (0, 0, 4, 8, 8, 8)]
    )


def test_constant_feature_scales_to_zero(spark):
    assert apply_scalers(spark, [7, 7]) == [(7, 0, 0)] * 2


def test_full_smallint_range_does_not_overflow(spark):
    assert [row[2] for row in apply_scalers(spark, [-32_768, 32_766, 32_767])] == [
        0,
        1,
        1,
    ]


def test_unseen_values_are_clipped_to_fitted_bounds(spark):
    assert [
        row[2] for row in apply_scalers(spark, [-9, 15, 99], fitted_on=[10, 20, 30])
    ] == [0, 0.5, 1]


def test_min_max_scaling_returns_null_when_fitted_on_nulls(spark):
    assert apply_scalers(spark, [5], fitted_on=[None])[0][2] is None
