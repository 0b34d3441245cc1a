"""Shared text classifier utilities: bounded training samples, text normalisation and sparse feature rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, octet_length, xxhash64

from threadloom.llm.common import arrays
from threadloom.llm.common.frames import sanitise_text
from threadloom.operators.joins import lookup_join
from threadloom.operators.sizes import materialize_unless_small
from threadloom.storage.scratch import materialize, scratch_scope

SPACE = ord(" ")

# Translation table that maps every ASCII byte except a-z to a space.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else SPACE for byte in range(256)
)


@dataclass(frozen=True)
class SparseRows:
    """Sparse feature rows stored as flat `keys` and `values` arrays, with per-row entry counts in `lengths`."""

    lengths: np.ndarray
    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def stacked(cls, parts: Sequence[SparseRows]) -> SparseRows:
        """Concatenate the rows of all parts, in order."""
        return cls(
            *(
                np.concatenate([getattr(part, name) for part in parts])
                for name in ("lengths", "keys", "values")
            )
        )

    @classmethod
    def of(
        cls, texts: pa.Array, feature_fn: Callable[[pa.Array], SparseRows]
    ) -> SparseRows:
        """Extract features from `texts` by applying `feature_fn` in batches."""
        batches = arrays.rebatch_by_text_size([pa.record_batch({"text": texts})])
        return cls.stacked(
            [feature_fn(texts[:0]), *(feature_fn(batch["text"]) for batch in batches)]
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum per-entry values within each row."""
        sums = np.zeros((len(self.lengths), *entry_values.shape[1:]))
        non_empty_rows = np.flatnonzero(self.lengths)
        sums[non_empty_rows] = np.add.reduceat(
            entry_values, arrays.lengths_to_offsets(self.lengths)[non_empty_rows]
        )
        return sums


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and lengths of the normalised texts.

    Each text is lowercased and padded with spaces. Anything but letters and marks is replaced with spaces.
    """
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}]+", " "
    )
    to_scalar = partial(pa.scalar, type=lowered.type)
    data, lengths = arrays.unpack(
        pc.binary_join_element_wise(
            to_scalar(" "), lowered, to_scalar(" "), to_scalar("")
        )
    )
    return (
        np.frombuffer(data.tobytes().translate(_NON_LETTER_TO_SPACE), np.uint8),
        lengths,
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Map margins to [0, 1] with the logistic sigmoid."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def build_text_index(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` plus `text_hash` and `text_size`. Prefer joining labels to this index over the full text."""
    return documents.select(
        *columns,
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("text_size"),
    )


def collect_training_sample(
    documents: DataFrame, labelled_index: DataFrame, max_rows: int, max_bytes: int
) -> pa.RecordBatch:
    """Collect distinct examples (`label`, `text`, `weight`), limited to `max_rows` rows and `max_bytes` of text.

    `labelled_index` is the output of `build_text_index` with a `label` column; rows with a null label
    or text are ignored. Sampling is stratified by label so that rare labels are represented, and `weight`
    is the number of distinct texts an example represents. Selection is deterministic, based on text hashes.
    """
    with scratch_scope():
        examples = materialize(
            labelled_index.select("label", "text_hash", "text_size").dropna().distinct()
        )
        label_counts = materialize_unless_small(
            examples.groupBy("label").agg(expr("count(*) AS n_texts"))
        )
        # Estimate each example's rank within its label from its hash.
        approx_rank = expr("(text_hash / pow(2, 64) + 0.5) * n_texts")
        ranked = lookup_join(examples, label_counts, "label").filter(
            approx_rank < 2 * max_rows
        )
        candidates = (
            ranked.orderBy(approx_rank, "text_hash", "label").limit(max_rows).toArrow()
        )
    fits_budget, remaining_bytes = [], max_bytes
    for size in candidates["text_size"].to_pylist():
        fits_budget.append(size <= remaining_bytes)
        remaining_bytes -= size * fits_budget[-1]
    sample = candidates.filter(pa.array(fits_budget, pa.bool_()))
    sample_hashes = documents.sparkSession.createDataFrame(sample.select(["text_hash"]))
    matched_docs = build_text_index(documents, "text").join(
        broadcast(sample_hashes), "text_hash", "left_semi"
    )
    texts = (
        matched_docs.dropDuplicates(["text_hash"])
        .select("text_hash", sanitise_text())
        .toArrow()
    )
    label_ids = (
        pc.index_in(sample["label"], pc.unique(sample["label"])).to_numpy().astype(int)
    )
    return pa.record_batch(
        {
            "label": sample["label"].combine_chunks(),
            "text": texts["text"]
            .take(pc.index_in(sample["text_hash"], texts["text_hash"]))
            .combine_chunks(),
            "weight": sample["n_texts"].to_numpy() / np.bincount(label_ids)[label_ids],
        }
    )
