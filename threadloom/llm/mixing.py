"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling (Baruah et al., 1996).

Each source is shuffled and split into blocks of documents. The output is a sequence of slots holding one
block each. Block j of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot is assigned to the released block with the earliest deadline. This meets every
deadline, so after t slots a source's block count differs from w * t by less than one, and every prefix
of the output matches the target mixture. Random sampling would deviate by about sqrt(t).

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
computed, and Spark joins it to the blocks regardless of how many there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import ceil, gcd, lcm

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import number_in_ranges
from threadloom.storage.scratch import materialize

DOCUMENTS_PER_BLOCK = 4

# Limits on collected and broadcast data. A mixture that exceeds them is rejected, never truncated.
MAX_SOURCES = 100_000
MAX_PERIOD = 1_000_000

# Derived weights are accurate to about 1 / RESOLUTION.
RESOLUTION = 20_000

SEED = 7


@dataclass(frozen=True)
class Mixture:
    """Relative `weights` by source and the number of slots to fill (default: until a source is exhausted)."""

    weights: Mapping[str | None, float]
    n_slots: int | None = None


def build_capped_mixture(
    documents: DataFrame,
    max_share: float = 0.05,
    block_documents: int = DOCUMENTS_PER_BLOCK,
) -> Mixture:
    """Weight sources by size, capping each at `max_share` of the input or an equal share, whichever is larger.

    Smaller sources are used in full, and only dominant ones are downsampled. Above `RESOLUTION`
    blocks the weights are rounded up, so a source may be exhausted slightly before the mixture ends.
    """
    block_counts = _count_blocks_by_source(documents, block_documents)
    cap = ceil(
        sum(block_counts.values()) * max(max_share, 1 / max(len(block_counts), 1))
    )
    capped_counts = {
        source: min(n_blocks, cap) for source, n_blocks in block_counts.items()
    }
    n_periods = ceil(sum(capped_counts.values()) / RESOLUTION)
    parts = {
        source: ceil(n_blocks / n_periods) for source, n_blocks in capped_counts.items()
    }
    return Mixture(parts, n_periods * sum(parts.values()))


def schedule_sources(
    documents: DataFrame, mixture: Mixture, block_documents: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Assign each document a position in the mixture. Returns one row per input row:

    document             the input row, as a struct
    weight               the target share of its `source`
    block, release, deadline   its block's index within the source, and the slot range allowed for that block
    slot, position       the output positions of its block and of the document itself
    selected             whether the slot is included in the mixture

    - Null is a valid source. A source without a positive weight has no slots and is not selected.
    - A source exhausted before `n_slots` leaves its remaining slots empty, and its last block may be partial.
    - Documents are shuffled by a hash of `doc_id` and, if present, `text`; both may be null. Duplicates are retained.
    - Deadline ties are broken by source name, in ascending order.
    - Other columns pass through inside `document`, regardless of their names.
    """
    spark = documents.sparkSession
    sources, parts = _to_integer_weights(mixture.weights)
    period, (source_ids, block_indices) = sum(parts), earliest_deadline_first(parts)
    n_slots = mixture.n_slots
    if n_slots is None:
        block_counts = _count_blocks_by_source(documents, block_documents)
        exhausted_at = [
            divmod(block_counts.get(source, 0), n_parts)
            for source, n_parts in zip(sources, parts)
        ]
        empty_slots = (
            exhausted_at[i][0] * period + slot
            for slot, i in enumerate(source_ids)
            if block_indices[slot] == exhausted_at[i][1]
        )
        n_slots = min(empty_slots, default=0)
    # Both lookup tables have at most MAX_PERIOD rows.
    weights_df = _create_lookup_df(
        spark,
        name=pa.array(sources, pa.string()),
        source_no=range(len(parts)),
        parts=parts,
    )
    slots_df = _create_lookup_df(
        spark, source_no=source_ids, turn=block_indices, offset=range(period)
    )
    # Break ties by input partition id so that even a very large group of duplicate rows is split across ranges.
    shuffled_df = documents.select(
        struct("*").alias("document"),
        col("source").cast("string").alias("source"),
        xxhash64(lit(SEED), "doc_id", *{"text"} & {*documents.columns}).alias("draw"),
        spark_partition_id().alias("origin"),
    )
    joined_df = shuffled_df.join(
        broadcast(weights_df), expr("source <=> name"), "left"
    ).fillna(-1, "source_no")
    return (
        number_in_ranges(
            joined_df.drop("source", "name"), ["source_no"], ["draw", "origin"]
        )
        .selectExpr(
            "*", f"IF(parts > 0, (position - 1) DIV {block_documents}, NULL) AS block"
        )
        .withColumn("turn", expr("block % parts"))
        .join(broadcast(slots_df), ["source_no", "turn"], "left")
        .withColumn("slot", expr(f"block DIV parts * {period} + offset"))
        .selectExpr(
            "document",
            f"coalesce(parts / {max(period, 1)}, 0D) AS weight",
            "block",
            f"block * {period} DIV parts AS release",
            f"((block + 1) * {period} + parts - 1) DIV parts AS deadline",
            "slot",
            f"slot * {block_documents} + (position - 1) % {block_documents} AS position",
            f"coalesce(slot < {n_slots}, false) AS selected",
        )
    )


def mix_sources(
    documents: DataFrame, mixture: Mixture, block_documents: int = DOCUMENTS_PER_BLOCK
) -> DataFrame:
    """Return the documents selected by `schedule_sources` in mixture order, with all their columns."""
    scheduled_df = schedule_sources(documents, mixture, block_documents)
    return scheduled_df.filter("selected").orderBy("position").select("document.*")


def recover_positions(documents: DataFrame) -> DataFrame:
    """Recover the order of a mixture written as Parquet, returning each `document` with its zero-based `position`.

    Spark scans files by size rather than by name, so the order must be rebuilt from file paths and
    row indices. Input that is not from a Parquet scan is first materialized in its current order.
    """

    def with_file_metadata(df: DataFrame) -> DataFrame:
        metadata = df.metadataColumn("_metadata")
        return df.select(
            struct("*"), metadata["file_path"], metadata["row_index"]
        ).toDF("document", "file", "row_no")

    try:
        indexed_df = with_file_metadata(documents)
    except AnalysisException:
        indexed_df = with_file_metadata(materialize(documents))
    # This collects only one row per file, and the driver already holds the file listing.
    rows_per_file = dict(indexed_df.groupBy("file").agg(F.max("row_no") + 1).collect())
    files = sorted(rows_per_file, key=lambda path: (len(path), path))
    row_counts = [rows_per_file[file] for file in files]
    offsets = [0, *accumulate(row_counts)][:-1]
    offsets_df = _create_lookup_df(
        documents.sparkSession,
        file=pa.array(files, pa.string()),
        first=offsets,
        frequency=row_counts,
    )
    return lookup_join(
        indexed_df, offsets_df, "file", frequencies=offsets_df
    ).selectExpr("document", "first + row_no AS position")


def earliest_deadline_first(parts: Sequence[int]) -> tuple[list[int], list[int]]:
    """Schedule one period for the integer weights `parts`. Return each slot's source id and per-source block index."""
    period = sum(parts)
    source_ids = []
    block_indices = []
    unreleased = [(0, source_id, 0) for source_id in range(len(parts))]
    released = []
    for slot in range(period):
        while unreleased and unreleased[0][0] <= slot:
            _, source_id, block_index = heapq.heappop(unreleased)
            heapq.heappush(
                released,
                (
                    -(-(block_index + 1) * period // parts[source_id]),
                    source_id,
                    block_index,
                ),
            )
        _, source_id, block_index = heapq.heappop(released)
        source_ids.append(source_id)
        block_indices.append(block_index)
        heapq.heappush(
            unreleased,
            (
                (block_index + 1) * period // parts[source_id],
                source_id,
                block_index + 1,
            ),
        )
    return source_ids, block_indices


def _to_integer_weights(
    weights: Mapping[str | None, float],
) -> tuple[list[str | None], list[int]]:
    """Return the positive-weight sources sorted by name, and the smallest integers proportional to their weights."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("a weight can't be negative")
    sources = sorted(
        (source for source in weights if weights[source] > 0),
        key=lambda name: (name is None, name),
    )
    ratios = [Fraction(weights[source]).limit_denominator(10**9) for source in sources]
    scale = Fraction(
        lcm(*(weight.denominator for weight in ratios)),
        gcd(*(weight.numerator for weight in ratios)) or 1,
    )
    parts = [int(weight * scale) for weight in ratios]
    if sum(parts) > MAX_PERIOD or not all(parts):
        raise ValueError(
            f"round the weights, so that they are whole parts of {MAX_PERIOD} or less"
        )
    return sources, parts


def _count_blocks_by_source(
    documents: DataFrame, block_documents: int
) -> dict[str | None, int]:
    source_counts = (
        documents.groupBy(col("source").cast("string")).count().take(MAX_SOURCES + 1)
    )
    if len(source_counts) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return {
        source: ceil(n_documents / block_documents)
        for source, n_documents in source_counts
    }


def _create_lookup_df(
    spark: SparkSession, **columns: pa.Array | Sequence[int]
) -> DataFrame:
    arrow_columns = [
        values if isinstance(values, pa.Array) else pa.array(values, pa.int64())
        for values in columns.values()
    ]
    return spark.createDataFrame(pa.table(arrow_columns, list(columns)))
