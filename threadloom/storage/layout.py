"""File layout and data-skipping filters for keyed tables.

Files are sorted by key and written with small pages. Parquet stores min/max statistics for each row
group and page, so a filter on a few key ranges skips the rest. A single range from a batch's min key
to its max key would not be selective enough: ids vary in length, and old records get refetched.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit

SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    "parquet.page.size.row.check.min": "64",
}

# Limits on the ranges in a filter and on the groups of adjacent keys they are built from.
# Additional keys only widen the ranges, so both limits bound the plan size without affecting results.
MAX_RANGES = 64
MAX_KEY_GROUPS = 10_000


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a range predicate on the first column of `keys_df` that matches all its values and few others."""
    key_name = keys_df.columns[0]
    ranges = _compute_key_ranges(keys_df.select(key_name).dropna())
    gaps = {
        i: _key_to_number(ranges[i][0]) - _key_to_number(ranges[i - 1][1])
        for i in range(1, len(ranges))
    }
    starts = [0, *sorted(sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1])]
    merged_ranges = [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip(starts, [*starts[1:], 0])
        if ranges
    ]
    return _build_range_predicate(col(key_name), merged_ranges)


def _compute_key_ranges(keys_df: DataFrame) -> list[tuple]:
    """Group the keys by prefix and return sorted, disjoint (min, max) ranges that cover them."""
    key_col = col(keys_df.columns[0])
    for suffix_length in count(step=2):
        prefix = left(
            key_col.cast("string"), length(key_col.cast("string")) - suffix_length
        )
        bounds_df = keys_df.groupBy(prefix).agg(
            F.min(key_col).alias("least"), F.max(key_col).alias("greatest")
        )
        bounds = bounds_df.limit(MAX_KEY_GROUPS + 1).toArrow()
        if len(bounds) <= MAX_KEY_GROUPS:
            break
    ranges: list[tuple] = []
    for min_key, max_key in sorted(
        zip(bounds["least"].to_pylist(), bounds["greatest"].to_pylist())
    ):
        if ranges and min_key <= ranges[-1][1]:
            ranges[-1] = ranges[-1][0], max(ranges[-1][1], max_key)
        else:
            ranges.append((min_key, max_key))
    return ranges


def _key_to_number(key: object) -> int:
    """Map a key to a number for comparing distances between keys. Strings are parsed as base-36 fractions."""
    return (
        key
        if isinstance(key, int)
        else int(re.sub("[^0-9a-z]", "0", str(key)[:24].lower()).ljust(48, "0"), 36)
    )


def _build_range_predicate(key_col: Column, ranges: Sequence[tuple]) -> Column:
    """Build a binary-search predicate that needs few comparisons per row and still supports Parquet pushdown."""
    if len(ranges) <= 1:
        return key_col.between(*ranges[0]) if ranges else lit(False)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    return ((key_col < upper[0][0]) & _build_range_predicate(key_col, lower)) | (
        (key_col >= upper[0][0]) & _build_range_predicate(key_col, upper)
    )
