"""A toxicity classifier trained to be invariant to the identity terms in a sentence.

Abuse often names its targets, so a naive classifier learns that identity terms are toxic and flags
"I am a gay man". Counterfactual logit pairing (Garg et al., 2019) mitigates this bias: each labelled
sentence with an identity term is paired with copies that name other groups, and the squared
difference of their logits is added to the loss.

The model is a sparse logistic regression on words and word prefixes. Weights are non-negative, so
friendly words cannot cancel out abusive ones. It is fitted on a bounded sample; scoring is then
distributed across the Spark executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from threadloom.llm.common import arrays
from threadloom.llm.common.features import (
    SPACE,
    SparseRows,
    logistic,
    normalise_texts,
    build_text_index,
    collect_training_sample,
)
from threadloom.llm.common.frames import sanitise_text
from threadloom.operators.sizes import repartition_small_input

# Identity terms covering sexual orientation, gender, origin, religion, age and disability.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer straight heterosexual homosexual lgbt lgbtq "
    "man men woman women male female transgender trans nonbinary "
    "african american arab asian black chinese european hispanic indian japanese latino latina mexican white "
    "immigrant immigrants refugee refugees "
    "atheist buddhist catholic christian christians hindu jew jews jewish muslim muslims protestant sikh "
    "elderly old young teenage blind deaf disabled autistic"
).split()

# Size limits for the training sample, the only data collected to the driver.
MAX_EXAMPLES = 6_000
MAX_EXAMPLE_BYTES = 12 * 2**20

# Word prefixes of these byte lengths are also features, so a word's weight generalizes to its inflections.
STEM_BYTES = (4, 5, 6, 7, 8)

# Length normalization starts to down-weight each word occurrence beyond roughly this many words.
SHORT_TEXT_WORDS = 100

# Maximum score for a text with no weighted features, regardless of the proportion of toxic labels.
MAX_BASE_SCORE = 0.25

SWAPS_PER_SENTENCE = 3
SEED = 7


@dataclass(frozen=True)
class Penalties:
    """Coefficients of the penalties added to the summed log loss: L1, L2 and each pair's squared logit difference."""

    sparsity: float = 0.3
    ridge: float = 0.03
    counterfactual: float = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted `keys` of the non-zero features, their `weights`, and the `intercept`."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        rows = _extract_features(texts, among=self.keys)
        return logistic(
            self.intercept
            + rows.sums(
                rows.values * self.weights[np.searchsorted(self.keys, rows.keys)]
            )
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    penalties: Penalties = Penalties(),
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> ToxicityModel:
    """Fit the model on the full texts of `documents` that have a `toxic` label (0 or 1) in `labels`.

    The sample is limited to `max_examples` texts and `max_example_bytes` bytes.

    - Null ids, labels and texts are ignored. Duplicates count once; a text with both labels counts once per label.
    - With no labelled texts, every score is 0.25, so nothing is rejected.
    - Even if every label is toxic, only a text's own words can raise its score above 0.25.
    """
    distinct_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("label")
    ).distinct()
    labelled = build_text_index(documents, "doc_id").join(distinct_labels, "doc_id")
    sample = collect_training_sample(
        documents, labelled, max_examples, max_example_bytes
    )
    return fit_toxicity(sample, identity_terms, penalties)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each input row as a `document` struct, along with its toxicity `score` from 0 to 1.

    - Null or empty texts get the model's minimum score. Long texts are not truncated.
    - Only `text` is read, so identical texts get the same score, and ids may be null or duplicated.
    - Other columns pass through inside `document`, regardless of their names.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = arrays.rebatch_by_text_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate([[], *(model.scores(batch["text"]) for batch in batches)])
        )

    return repartition_small_input(documents).select(
        struct("*").alias("document"), score(sanitise_text()).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, preserving all columns."""
    return (
        score_toxicity(documents, model)
        .filter(col("score") < threshold)
        .select("document.*")
    )


def generate_counterfactual_pairs(
    texts: Iterable[str], terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Pair each sentence containing one of `terms` with copies in which every term is replaced by another."""
    term_pattern = re.compile(
        rf"\b(?:{'|'.join(map(re.escape, terms))})\b", re.IGNORECASE
    )
    term_indices = {term.lower(): index for index, term in enumerate(terms)}
    rng = np.random.default_rng(SEED)

    def sample_replacement(match: re.Match) -> str:
        return terms[
            (term_indices.get(match[0].lower(), 0) + rng.integers(1, len(terms)))
            % len(terms)
        ]

    for text in texts:
        for sentence in filter(term_pattern.search, re.split(r"(?<=[.!?\n])\s*", text)):
            for _ in range(SWAPS_PER_SENTENCE):
                yield sentence, term_pattern.sub(sample_replacement, sentence)


def fit_toxicity(
    sample: pa.RecordBatch, identity_terms: Sequence[str], penalties: Penalties
) -> ToxicityModel:
    """Fit the model on a sample from `collect_training_sample` with boolean labels."""
    pairs = []
    if len(identity_terms) > 1:
        has_term = pc.match_substring_regex(
            sample["text"], "|".join(map(re.escape, identity_terms)), ignore_case=True
        )
        pairs = list(
            generate_counterfactual_pairs(
                sample["text"].filter(has_term).to_pylist(), identity_terms
            )
        )
    pair_features = (
        SparseRows.of(
            pa.array([pair[side] for pair in pairs], pa.string()), _extract_features
        )
        for side in (0, 1)
    )
    rows = SparseRows.stacked(
        [
            SparseRows.of(sample["text"], _extract_features),
            _subtract_rows(*pair_features),
        ]
    )
    sample_weights = (
        sample["weight"].to_numpy()
        * len(sample)
        / max(sample["weight"].to_numpy().sum(), 1)
    )
    return _CoordinateDescentSolver(
        rows, sample["label"].to_numpy(zero_copy_only=False), sample_weights, penalties
    ).solve()


class _CoordinateDescentSolver:
    """Coordinate descent on the penalized loss. `rows` holds the examples, then one difference row per pair."""

    ENTRANTS_PER_CYCLE = 200
    MAX_CYCLES = 40
    SWEEPS_PER_CYCLE = 15
    TOLERANCE = 0.05

    def __init__(
        self,
        rows: SparseRows,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
        penalties: Penalties,
    ):
        self.penalties = penalties
        n_pairs = len(rows.lengths) - len(is_toxic)
        self.targets = np.pad(is_toxic.astype(float), (0, n_pairs))
        self.importance = np.pad(sample_weights, (0, n_pairs))
        self.is_example = np.arange(len(rows.lengths)) < len(is_toxic)
        self.stiffness = 2 * penalties.counterfactual * ~self.is_example
        self.margins = np.zeros(len(rows.lengths))
        self.intercept = 0.0
        order = np.argsort(rows.keys)
        self.row_nos = np.repeat(
            np.arange(len(rows.lengths), dtype=np.int32), rows.lengths
        )[order]
        self.values = rows.values[order]
        self.keys, n_entries = np.unique(rows.keys, return_counts=True)
        self.offsets, self.weights = arrays.lengths_to_offsets(n_entries), np.zeros(
            len(self.keys)
        )

    def solve(self) -> ToxicityModel:
        """Add the features that most reduce the loss to the active set, optimize, and repeat until none remain."""
        candidates = np.zeros(0, dtype=int)
        for _ in range(self.MAX_CYCLES):
            active = np.concatenate([np.flatnonzero(self.weights), candidates])
            for _ in range(self.SWEEPS_PER_CYCLE):
                self._move_intercept()
                for feature in active:
                    self._move(feature)
                active = active[self.weights[active] > 0]
            gradients = self._slopes(slice(None))[0].astype(np.float32)
            gains = (
                -np.add.reduceat(
                    gradients[self.row_nos] * self.values, self.offsets[:-1]
                )
                - self.penalties.sparsity
            )
            candidates = np.flatnonzero((gains > self.TOLERANCE) & (self.weights == 0))
            candidates = candidates[
                np.argsort(-gains[candidates], kind="stable")[: self.ENTRANTS_PER_CYCLE]
            ]
            if not len(candidates):
                break
        return ToxicityModel(
            self.keys[self.weights > 0], self.weights[self.weights > 0], self.intercept
        )

    def _slopes(self, row_indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and second derivatives of the loss with respect to each selected row's margin."""
        margins = self.margins[row_indices]
        sample_weights = self.importance[row_indices]
        pair_penalties = self.stiffness[row_indices]
        probabilities = logistic(margins)
        gradients = (
            sample_weights * (probabilities - self.targets[row_indices])
            + pair_penalties * margins
        )
        return (
            gradients,
            sample_weights * probabilities * (1 - probabilities) + pair_penalties,
        )

    def _move(self, feature: int) -> None:
        entries = slice(self.offsets[feature], self.offsets[feature + 1])
        row_indices = self.row_nos[entries]
        values = self.values[entries]
        weight = self.weights[feature]
        gradients, hessians = self._slopes(row_indices)
        weight_gradient = (
            gradients @ values
            + self.penalties.sparsity
            + 2 * self.penalties.ridge * weight
        )
        step = min(
            max(
                -weight_gradient / (hessians @ values**2 + 2 * self.penalties.ridge),
                -weight,
                -2.0,
            ),
            2.0,
        )
        self.weights[feature] += step
        self.margins[row_indices] += step * values

    def _move_intercept(self) -> None:
        # An empty pseudo-example with a soft label keeps the intercept finite if a class is missing.
        gradient, hessian = (
            derivatives[self.is_example].sum()
            for derivatives in self._slopes(slice(None))
        )
        probability = logistic(self.intercept)
        max_step = np.log(MAX_BASE_SCORE / (1 - MAX_BASE_SCORE)) - self.intercept
        step = -(gradient + probability - MAX_BASE_SCORE) / (
            hessian + probability * (1 - probability)
        )
        step = float(np.clip(step, -2, min(max_step, 2)))
        self.intercept += step
        self.margins[self.is_example] += step


def _extract_features(texts: pa.Array, among: np.ndarray | None = None) -> SparseRows:
    """Extract hashed word and prefix features from each text, optionally restricted to the sorted keys in `among`.

    Each value is the square root of the term frequency, with mild normalization for text length.
    """
    data, text_lengths = normalise_texts(texts)
    starts, lengths, n_words = arrays.split_words(data != SPACE, text_lengths)
    text_id_bits = arrays.lengths_to_segment_ids(n_words).astype(np.uint64) << 32
    prefixes = arrays.sliding_uint64_view(data)[starts]
    feature_groups = [(arrays.hash_spans(data, starts, lengths), lengths > 0)]
    feature_groups += [
        (arrays.mix64(prefixes & arrays.BYTE_MASKS[n]), lengths >= n)
        for n in STEM_BYTES
    ]
    if among is not None:
        # Prefilter with a small bitmap to eliminate most keys before the exact lookup.
        key_bitmap = np.zeros(2**18, dtype=bool)
        key_bitmap[among >> 14] = True
        feature_groups = [
            (hashes, mask & key_bitmap[(hashes >> 46).view(np.int64)])
            for hashes, mask in feature_groups
        ]
    occurrences = np.concatenate(
        [text_id_bits[mask] | hashes[mask] >> 32 for hashes, mask in feature_groups]
    )
    entries, counts = np.unique(occurrences, return_counts=True)
    if among is not None:
        is_known = arrays.find_sorted_indices(among, entries.astype(np.uint32)) >= 0
        entries = entries[is_known]
        counts = counts[is_known]
    text_indices = (entries >> 32).view(np.int64)
    values = np.sqrt(counts) / (1 + n_words[text_indices] / SHORT_TEXT_WORDS) ** 0.25
    return SparseRows(
        np.bincount(text_indices, minlength=len(texts)),
        entries.astype(np.uint32),
        values.astype(np.float32),
    )


def _subtract_rows(original: SparseRows, counterfactual: SparseRows) -> SparseRows:
    """Subtract each row of `counterfactual` from the corresponding row of `original`."""
    entries = np.concatenate(
        [
            arrays.lengths_to_segment_ids(rows.lengths) << 32 | rows.keys
            for rows in (original, counterfactual)
        ]
    )
    entries, entry_indices = np.unique(entries, return_inverse=True)
    values = np.bincount(
        entry_indices, np.concatenate([original.values, -counterfactual.values])
    ).astype(np.float32)
    entries = entries[values != 0]
    values = values[values != 0]
    return SparseRows(
        np.bincount(entries >> 32, minlength=len(original.lengths)),
        entries.astype(np.uint32),
        values,
    )
