"""Score texts with an n-gram language model represented as a weighted backoff automaton.

Each state is a context of up to `order - 1` tokens. It has an arc for every token observed after that
context, and a failure arc that backs off to the next shorter context (Allauzen, Mohri and Roark, 2003).
Weights use Dirichlet smoothing (MacKay and Peto, 1995), with add-one unigrams as the base case:

    P(w | h) = (c(hw) + s * P(w | shorter h)) / (c(h) + s)        P(w) = (c(w) + 1) / (N + V + 1)

N-grams are not pruned, so the full automaton grows with the corpus and is too large to broadcast.
Instead, Spark counts n-grams in shards and sends each chunk of documents the counts for the n-grams
it contains. Each chunk then builds only the states and arcs reachable from its texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from threadloom.llm.common import arrays
from threadloom.llm.common.counting import (
    KEYS_PER_SHARD,
    REQUEST_SCHEMA,
    ShardedCounter,
    decode_totals,
)
from threadloom.llm.common.frames import (
    WIDE_ROW_WRITE_OPTIONS,
    compute_num_partitions,
    working_space,
)
from threadloom.llm.common.words import (
    CHUNK_BYTES,
    WordChunk,
    hash_ngrams,
    build_word_chunks,
)
from threadloom.storage.scratch import materialize_with_totals

# Dirichlet prior strength (s above): the count at which a context has the same weight as its backoff context.
PRIOR_STRENGTH = 1_000.0

# Hash of the end-of-text token, which also serves as the context for a text's first token.
BOUNDARY_TOKEN = np.uint64(0)

# State for the empty context.
ROOT_STATE = 0

# Tokens per segment. Segments are scored together in one vectorized traversal.
STRETCH = 64


def score_texts(
    documents: DataFrame,
    trains: Column | None = None,
    order: int = 3,
    prior_strength: float = PRIOR_STRENGTH,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Train a language model on the documents matching `trains` (default: all), then score every document.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Returns one row per input row: `doc_id`, `trained`, `n_tokens`, `n_known` (tokens seen in
    training), `train_tokens` (N), `base_score` (log10 probability under the unigram model) and
    `score` (log10 probability under the full model). N-grams are identified by their hashes.

    - A null or blank text has only the end-of-text token. Long texts are not truncated.
    - Each row is a document: duplicate rows each count in training, and ids may be null or non-unique.
    - A null `trains` is treated as false. With no training data, every token has probability 1.
    - Columns other than `doc_id`, `text` and those referenced by `trains` are ignored.
    """
    if order < 1 or prior_strength <= 0:
        raise ValueError("the order and the prior strength must be positive")
    spark = documents.sparkSession
    is_training = lit(True) if trains is None else trains.eqNullSafe(True)
    with working_space(spark) as materialize_result:
        chunks, n_words = build_word_chunks(
            documents, "doc_id", is_training.alias("trained"), chunk_bytes=chunk_bytes
        )
        n_shards = compute_num_partitions(spark, n_words, KEYS_PER_SHARD)
        count_dfs, totals = zip(
            *(_count_ngrams(chunks, n, order, n_shards) for n in range(1, order + 1))
        )
        model = Smoothing(
            order, prior_strength, totals[0]["tokens"] or 0, totals[0]["distinct"] or 0
        )
        schema = (
            f"doc_id {documents.select('doc_id').dtypes[0][1]}, trained boolean, n_tokens long, n_known long, "
            "train_tokens long, base_score double, score double"
        )
        cogrouped = chunks.groupBy("chunk").cogroup(
            reduce(DataFrame.union, count_dfs).groupBy("chunk")
        )
        return materialize_result(
            cogrouped.applyInArrow(
                lambda rows, responses: _score_chunk(rows, responses, model), schema
            )
        )


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters, with the total and distinct token counts of the training data."""

    order: int
    prior_strength: float
    n_tokens: int
    n_distinct: int

    def unigram(self, counts: np.ndarray | int) -> np.ndarray:
        """Return add-one smoothed probabilities. The denominator's extra 1 covers all out-of-vocabulary words."""
        return (counts + 1) / (self.n_tokens + self.n_distinct + 1)


@dataclass(frozen=True)
class Automaton:
    """Backoff automaton with arcs sorted by `arc_keys` (state, token), one failure arc per state and log10 weights."""

    arc_keys: np.ndarray
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def of(
        cls, ngram_ids: list[np.ndarray], counts: list[np.ndarray], model: Smoothing
    ) -> Automaton:
        """Build the part of the automaton reachable from a token sequence that ends with a boundary token.

        For each n-gram length starting at 1, `ngram_ids` holds the id of the n-gram ending at each token, and
        `counts` holds the training count per id. The root has an arc for every token, including unknown ones.
        """
        tokens = ngram_ids[0]
        prior_strength = model.prior_strength
        arcs = []
        failure_arcs = [([ROOT_STATE], [0.0])]
        n_states = 1
        # Ids, counts, probabilities and target states of the next lower-order n-grams.
        lower_ids = np.zeros_like(tokens)
        lower_counts = None
        lower_probs = None
        lower_states = np.array([ROOT_STATE])
        for length, (ids, count) in enumerate(zip(ngram_ids, counts), start=1):
            ends = np.zeros(len(count), dtype=np.int64)
            ends[ids] = np.arange(len(ids))
            context = lower_ids[np.maximum(ends - 1, 0)]
            suffix = lower_ids[ends]
            if length == 1:
                probs, has_arc = model.unigram(count), slice(None)
            else:
                probs = (count + prior_strength * lower_probs[suffix]) / (
                    lower_counts[context] + prior_strength
                )
                has_arc = count > 0
            states = lower_states[suffix]
            if length < model.order:
                # The context resets at each text boundary.
                seen = np.flatnonzero(
                    (count > 0) & ((tokens[ends] != tokens[-1]) | (length == 1))
                )
                failure_arcs.append(
                    (
                        states[seen],
                        np.log10(prior_strength / (count[seen] + prior_strength)),
                    )
                )
                states[seen] = n_states + np.arange(len(seen))
                n_states += len(seen)
            keys = lower_states[context[has_arc]] << 32 | tokens[ends[has_arc]]
            arcs.append((keys, states[has_arc], np.log10(probs[has_arc])))
            lower_ids = ids
            lower_counts = count
            lower_probs = probs
            lower_states = states
        keys, targets, weights = map(np.concatenate, zip(*arcs))
        sort_order = np.argsort(keys)
        return cls(
            keys[sort_order],
            targets[sort_order],
            weights[sort_order],
            *map(np.concatenate, zip(*failure_arcs)),
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches. Return the new states and weights."""
        states, weights = states.copy(), np.zeros(len(states))
        # Sort the lookups for better memory locality.
        pending = np.argsort(states << 32 | tokens)
        while len(pending):
            arcs = arrays.find_sorted_indices(
                self.arc_keys, states[pending] << 32 | tokens[pending]
            )
            matched, arcs, pending = (
                pending[arcs >= 0],
                arcs[arcs >= 0],
                pending[arcs < 0],
            )
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def walk(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the weight of each token in a left-to-right traversal.

        A state depends only on the last `context_size` tokens. Starting from the root that many tokens
        before a segment therefore gives its correct initial state, so all segments can be scored at once.
        """
        weights = np.zeros(len(tokens))
        segment_starts = np.arange(context_size, len(tokens), STRETCH)
        states = np.full(len(segment_starts), ROOT_STATE)
        for offset in range(-context_size, STRETCH):
            positions = segment_starts[segment_starts + offset < len(tokens)] + offset
            states, step_weights = self.step(
                states[: len(positions)], tokens[positions]
            )
            if offset >= 0:
                weights[positions] = step_weights
        return weights


def _count_ngrams(
    chunks: DataFrame, length: int, order: int, n_shards: int
) -> tuple[DataFrame, dict]:
    """Materialize the training counts for each chunk's n-grams of the given `length` and return them with totals."""
    counter = ShardedCounter(n_shards, key_bytes=8 if length == 1 else 6)
    requests = chunks.mapInArrow(
        partial(_build_count_requests, counter=counter, length=length, order=order),
        REQUEST_SCHEMA,
    )
    responses = counter.answers(requests).withColumn("length", lit(length))
    return materialize_with_totals(
        responses,
        WIDE_ROW_WRITE_OPTIONS,
        distinct=F.sum("n_counted"),
        tokens=F.sum("n_occurrences"),
    )


def _build_count_requests(
    batches: arrays.Batches, counter: ShardedCounter, length: int, order: int
) -> arrays.Batches:
    for batch in batches:
        for chunk in (WordChunk.read(batch, i) for i in range(len(batch))):
            ngram_hashes, ngram_ids = _index_ngrams(
                _add_boundary_tokens(chunk, order), length
            )
            is_training = np.repeat(
                chunk.carried.field("trained").to_numpy(zero_copy_only=False),
                chunk.n_words + 1,
            )
            # An n-gram may start at the boundary token before its text, but must not cross it.
            training_ids = ngram_ids[order - 1 :][
                is_training & (arrays.concat_ranges(2, chunk.n_words + 1) >= length)
            ]
            yield counter.questions(
                chunk.number,
                ngram_hashes,
                np.bincount(training_ids, minlength=len(ngram_hashes)),
            )


def _score_chunk(rows: pa.Table, responses: pa.Table, model: Smoothing) -> pa.Table:
    chunk = WordChunk.read(rows)
    context_size = model.order - 1
    lengths = range(1, model.order + 1)
    tokens = _add_boundary_tokens(chunk, model.order)
    ngram_ids = [_index_ngrams(tokens, length)[1] for length in lengths]
    counts = [
        decode_totals(responses.filter(pc.equal(responses["length"], length)))
        for length in lengths
    ]
    weights = Automaton.of(ngram_ids, counts, model).walk(ngram_ids[0], context_size)[
        context_size:
    ]
    token_counts = counts[0][ngram_ids[0][context_size:]]
    starts = arrays.lengths_to_offsets(chunk.n_words + 1)[:-1]
    return pa.table(
        {
            "doc_id": chunk.carried.field("doc_id"),
            "trained": chunk.carried.field("trained"),
            "n_tokens": chunk.n_words + 1,
            "n_known": np.add.reduceat(token_counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), model.n_tokens),
            "base_score": np.add.reduceat(
                np.log10(model.unigram(token_counts)), starts
            ),
            "score": np.add.reduceat(weights, starts),
        }
    )


def _add_boundary_tokens(chunk: WordChunk, order: int) -> np.ndarray:
    """Return the chunk's words with a boundary token after each text and `order - 1` more as left padding."""
    return np.insert(
        chunk.words,
        np.concatenate([np.zeros(order - 1, dtype=int), np.cumsum(chunk.n_words)]),
        BOUNDARY_TOKEN,
    )


def _index_ngrams(tokens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes of n-grams of this `length`, and the index of the one ending at each token."""
    padded = np.concatenate([np.full(length - 1, BOUNDARY_TOKEN), tokens])
    return np.unique(hash_ngrams(padded, length), return_inverse=True)
