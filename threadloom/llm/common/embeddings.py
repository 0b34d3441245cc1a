"""Shared helpers for validating, sampling and processing embedding tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall, xxhash64

from threadloom.llm.common import arrays
from threadloom.storage.scratch import materialize

# Inputs with more distinct embedding lengths than this are rejected: they can't all come from real models.
MAX_LENGTHS = 256

# Jobs that replicate the vectors many times run in passes. Each pass shuffles about this many copies
# or this many bytes, whichever is larger, and its shuffle files are cleaned up before the next pass.
COPIES_PER_PASS = 3
BYTES_PER_PASS = 2**26


def is_valid_embedding() -> Column:
    """Check that `embedding` is a non-null, nonzero vector with only finite components."""
    is_finite = forall(
        "embedding", lambda value: (F.abs(value) < float("inf")).eqNullSafe(True)
    )
    return (is_finite & exists("embedding", lambda value: value != 0)).eqNullSafe(True)


def count_by_length(vectors: DataFrame) -> dict[int, int]:
    """Count the vectors of each length. Only vectors of the same length are comparable."""
    counts = dict(vectors.groupBy(F.size("embedding")).count().take(MAX_LENGTHS + 1))
    if len(counts) > MAX_LENGTHS:
        raise ValueError(
            f"the embeddings have more than {MAX_LENGTHS} different lengths"
        )
    return dict(sorted(counts.items()))


def hash_sample(vectors: DataFrame, n_vectors: int, size: int) -> DataFrame:
    """Sample about `size` of `n_vectors` distinct vectors by content hash. The count varies by about sqrt(size)."""
    normalized_hash = xxhash64("embedding") / 2.0**64 + 0.5
    return vectors.filter(normalized_hash * n_vectors <= size)


def run_in_passes(
    shuffle_fractions: Sequence[float],
    table_bytes: int,
    run_pass: Callable[[range], DataFrame],
) -> DataFrame:
    """Call `run_pass` on consecutive ranges of part indices, materialize each result, and return their union.

    `shuffle_fractions` gives the fraction of the table that each part shuffles.
    """
    shuffle_bytes = np.ceil(np.multiply(shuffle_fractions, table_bytes)).astype(
        np.int64
    )
    pass_slices = arrays.slice_by_size(
        shuffle_bytes, max(COPIES_PER_PASS * table_bytes, BYTES_PER_PASS)
    )
    return reduce(
        DataFrame.union,
        [
            materialize(run_pass(range(parts.start, parts.stop)))
            for parts in pass_slices
        ],
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert vectors of the given `length` to a matrix with one row per vector, preserving their dtype."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(-1, length)
