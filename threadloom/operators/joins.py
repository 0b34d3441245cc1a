"""Skew-aware joins that broadcast only data known to be small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from threadloom.operators.sizes import (
    fits_broadcast,
    in_portions,
    materialize_unless_small,
)
from threadloom.operators.skew import (
    transform_with_skew_split,
    filter_hot_rows,
    select_hot_keys,
    estimate_key_frequencies,
    exclude_hot_rows,
)
from threadloom.storage.scratch import materialize

ROWS_PER_SALT = 100_000


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    frequencies: DataFrame | None = None,
    reused: bool = False,
    portioned: bool = False,
) -> DataFrame:
    """Join a large `df` to a `lookup` with unique join keys (duplicates are allowed for semi and anti joins).

    Spark broadcasts the lookup if it is small enough. Otherwise only the lookup rows for hot keys are
    broadcast, so rows with those keys avoid a shuffle, and the remaining, evenly distributed rows use
    a regular shuffle join. Pass `frequencies` if the key counts are cheaper to obtain than a sample
    of `df`; they affect only the plan, never the result. Set `reused` if the result will be read more
    than once: a result that required a shuffle is then materialized instead of being recomputed.
    Set `portioned` for very large numbers of narrow rows: any shuffle of them then uses `in_portions`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    is_filtering_join = how in ("left_semi", "left_anti")
    if is_filtering_join:
        lookup = lookup.select(*keys)
    if fits_broadcast(lookup):
        return df.join(lookup, keys, how)
    if is_filtering_join:
        lookup = lookup.distinct()
    hot_keys = select_hot_keys(
        estimate_key_frequencies(df, keys) if frequencies is None else frequencies, keys
    )
    joined = transform_with_skew_split(
        df,
        hot_keys,
        ordinary=lambda subset: (
            in_portions(subset, *keys) if portioned else subset
        ).join(exclude_hot_rows(lookup, hot_keys), keys, how),
        large=lambda subset: subset.join(
            broadcast(filter_hot_rows(lookup, hot_keys)), keys, how
        ),
    )
    return materialize(joined) if reused else joined


def salted_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where no subset of `right` is guaranteed safe to broadcast.

    A hot key's rows in `left` are distributed over as many salt values as needed, and its rows in
    `right` are replicated for each salt value. `left` is read twice.
    """
    if fits_broadcast(right):
        return left.join(right, key)
    salt_counts = estimate_key_frequencies(left, [key]).selectExpr(
        key, "frequency", f"ceil(frequency / {rows_per_salt}) AS _n_salts"
    )
    hot_key_salts = materialize(salt_counts.filter("_n_salts > 1"))
    left_with_salts = lookup_join(
        left, hot_key_salts.drop("frequency"), key, "left", frequencies=hot_key_salts
    )
    right_with_salts = lookup_join(right, hot_key_salts.drop("frequency"), key, "left")
    n_salts = expr("coalesce(_n_salts, 1)")
    return (
        left_with_salts.withColumn("_salt", pmod(xxhash64(*left.columns), n_salts))
        .join(
            right_with_salts.withColumn(
                "_salt", explode(sequence(lit(0), n_salts - 1))
            ),
            [key, "_salt"],
        )
        .drop("_salt", "_n_salts")
    )


def join_statistics(
    df: DataFrame, statistics: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the statistics of each row's `by` group, or nulls if the group has none.

    Without `by`, `statistics` must have at most one row. Its values are added as literals, because an
    unpartitioned window would move every row to a single partition.
    """
    if by:
        return lookup_join(df, materialize_unless_small(statistics), by, "left")
    values = statistics.first() or dict.fromkeys(statistics.columns)
    return df.withColumns(
        {f.name: lit(values[f.name]).cast(f.dataType) for f in statistics.schema}
    )
