"""Reconstruct the version history of posts, since the store keeps only their latest state."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from threadloom.operators.ranking import number_in_ranges, number_in_windows
from threadloom.operators.skew import transform_with_skew_split, find_hot_keys

TRACKED_COLUMNS = ("ups", "num_comments", "link_flair_text", "selftext")


def versions(
    fetches: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and run of consecutive fetches with equal `tracked_cols`.

    A version is valid from its first fetch until the next version's first fetch; `valid_to` is null
    for the current version. Reverting to earlier values starts a new version. Fetches for
    non-skewed ids are shuffled only once.
    """

    def build_versions(
        number_rows: Callable[..., DataFrame], df: DataFrame
    ) -> DataFrame:
        version_starts = (
            number_rows(df.distinct(), ["id"], ["fetch_id"], previous=tracked_cols)
            .filter(f"NOT previous <=> struct({', '.join(tracked_cols)})")
            .selectExpr(
                "id",
                "fetched_at AS valid_from",
                "position AS start",
                "group_size AS all_fetches",
                *tracked_cols,
            )
        )
        return number_rows(
            version_starts, ["id"], ["start"], following=["valid_from", "start"]
        ).selectExpr(
            "id",
            "cast(position AS int) AS version_no",
            "valid_from",
            "following.valid_from AS valid_to",
            "coalesce(following.start, all_fetches + 1) - start AS n_fetches",
            *tracked_cols,
        )

    fetches_with_id = fetches.filter("id IS NOT NULL").select(
        "id", "fetch_id", "fetched_at", *tracked_cols
    )
    return transform_with_skew_split(
        fetches_with_id,
        find_hot_keys(fetches_with_id, ["id"]),
        ordinary=lambda df: build_versions(number_in_windows, df.repartition("id")),
        large=lambda df: build_versions(number_in_ranges, df),
    )
