"""Sparse vectors in coordinate format (`item`, `word`, `weight`), so that no vector has to fit in one task."""

from __future__ import annotations

from functools import partial

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructField, StructType

from threadloom.operators.batches import products_in_cells
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import (
    number_in_ranges,
    number_in_windows,
    get_top_k_per_group,
)
from threadloom.operators.sizes import (
    in_portions,
    materialize_narrow,
    materialize_unless_small,
)
from threadloom.operators.skew import transform_with_skew_split, find_hot_keys
from threadloom.storage.scratch import materialize

# Number of top-weighted words used as blocking keys for each vector.
BLOCKING_WORDS_PER_ITEM = 10
# Vectors that share a blocking key are compared in buckets of at most this size.
BUCKET_SIZE = 128
# Approximate number of entries per vector slice. Bounds task memory without affecting results.
ENTRIES_PER_SLICE = 8_192


def normalize_vectors(entries: DataFrame) -> DataFrame:
    """L2-normalize each item's vector, dropping zero weights and adding its non-zero count as `n_entries`."""
    non_zero = entries.filter("weight != 0")
    norms = non_zero.groupBy("item").agg(
        expr("sqrt(sum(weight * weight)) length"), expr("count(*) n_entries")
    )
    with_norm = lookup_join(
        non_zero, materialize_unless_small(norms), "item", portioned=True
    )
    return materialize_narrow(
        with_norm.withColumn("weight", expr("weight / length")).drop("length")
    )


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    n_blocking_words: int = BLOCKING_WORDS_PER_ITEM,
    cell_size: int = BUCKET_SIZE,
    slice_entries: int = ENTRIES_PER_SLICE,
) -> DataFrame:
    """Return up to `k` approximate nearest neighbours per item as `item`, `rank_no`, `neighbour` and `cosine`.

    `vectors` comes from `normalize_vectors`, ideally without words unique to one item. Cosine similarities
    are exact, but candidate selection is approximate to avoid comparing all pairs that share a word.

    High similarity comes from words with a large weight in both vectors, so each item's top-weighted
    words serve as blocking keys. Each word's items are ranked by weight and split evenly into
    buckets (`cell`) for pairwise comparison. A common word is thus spread over many buckets and
    tasks, no item is dropped, and bucket assignment is deterministic.

    Comparisons use all of an item's entries. Each bucket is hash-partitioned by word into as many
    slices as its largest vector needs, and the partial dot products are summed.
    """
    item_type = vectors.schema["item"].dataType.simpleString()
    pairs = (
        _slice_vectors(
            vectors,
            _assign_buckets(vectors, n_blocking_words, cell_size),
            slice_entries,
        )
        .mapInArrow(
            partial(products_in_cells, k=k),
            f"cell long, one {item_type}, other {item_type}, product double",
        )
        .groupBy("one", "other", "cell")
        .agg(expr("sum(product) AS cosine"))
        .groupBy("one", "other")
        .agg(expr("least(max(cosine), 1D) AS cosine"))
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, one, other, other, one) AS (item, neighbour)", "cosine"
    )
    top_neighbours = get_top_k_per_group(
        symmetric_pairs, ["item"], [F.round("cosine", 12).desc(), "neighbour"], k
    )
    return get_top_k_per_group(
        top_neighbours, ["item"], [desc("cosine"), "neighbour"], k
    ).select("item", "rank_no", "neighbour", "cosine")


def to_ml_vectors(entries: DataFrame, size: int) -> DataFrame:
    """Build one Spark ML `features` vector per `item` from entries with a `weight` and an `index` below `size`.

    Indices are unique within an item, so at most `size` entries are collected per item. The vectors are
    written as their underlying struct and read back as `VectorUDT`, which avoids a Python UDF and
    gives iterative algorithms an input that survives executor loss.
    """
    vector_expr = f"struct(0Y AS type, {size} AS size, cells.index AS indices, cells.weight AS values) AS features"
    grouped_entries = entries.groupBy("item").agg(
        expr("sort_array(collect_list(struct(index, weight))) AS cells")
    )
    schema = StructType([entries.schema["item"], StructField("features", VectorUDT())])
    return materialize(grouped_entries.selectExpr("item", vector_expr), schema=schema)


def _assign_buckets(
    vectors: DataFrame, n_blocking_words: int, cell_size: int
) -> DataFrame:
    """Return one row per `item` and assigned bucket (`cell`), with the bucket's maximum `n_entries`."""
    # Round so that floating-point error cannot break ties. Ties are broken by a per-word hash, so
    # equally weighted items get different candidates in each bucket.
    weight_desc = F.round("weight", 9).desc()
    blocking_entries = materialize(
        get_top_k_per_group(vectors, ["item"], [weight_desc, "word"], n_blocking_words)
    )
    ranking_kwargs = {
        "by": ["word"],
        "order": [weight_desc, F.hash("word", "item"), "item"],
    }
    ranked = transform_with_skew_split(
        blocking_entries,
        find_hot_keys(blocking_entries, ["word"]),
        partial(number_in_windows, **ranking_kwargs),
        partial(number_in_ranges, **ranking_kwargs),
    )
    bucket_expr = f"xxhash64(word, (position - 1) * ceil(group_size / {cell_size}) DIV group_size)"
    assignments = ranked.filter("group_size > 1").selectExpr(
        "item", f"{bucket_expr} AS cell", "n_entries"
    )
    return assignments.selectExpr(
        "item", "cell", "max(n_entries) OVER (PARTITION BY cell) AS n_entries"
    )


def _slice_vectors(
    vectors: DataFrame, buckets: DataFrame, slice_entries: int
) -> DataFrame:
    """Return each item's `words` and `weights` per bucket slice (`piece`), partitioned and sorted by `piece`.

    Slice counts are powers of two, so each bucket slice falls within a single slice of each item.
    """
    n_slices = f"bigint(pow(2, greatest(ceil(log2(n_entries / {slice_entries})), 0)))"
    item_slices = (
        vectors.selectExpr(
            "item", f"{n_slices} AS n_own", "xxhash64(word) AS word", "weight"
        )
        .transform(in_portions, "item")
        .groupBy("item", "n_own", expr("pmod(word, n_own) AS own"))
        .agg(expr("collect_list(struct(word, weight)) AS entries"))
    )
    slice_filter_expr = "IF(n_own = n_slices, entries, filter(entries, entry -> pmod(entry.word, n_slices) = slice)) AS entries"
    return (
        item_slices.join(
            buckets.selectExpr("item", "cell", f"{n_slices} AS n_slices"), "item"
        )
        .selectExpr("*", "explode(sequence(own, n_slices - 1, n_own)) AS slice")
        .selectExpr(
            "xxhash64(cell, slice) AS piece",
            "cell",
            "n_slices",
            "item",
            slice_filter_expr,
        )
        .selectExpr(
            "piece",
            "cell",
            "n_slices",
            "item",
            "entries.word AS words",
            "entries.weight AS weights",
        )
        .repartition("piece")
        .transform(in_portions, "piece")
        .sortWithinPartitions("piece", "item")
    )
