"""Small edge-case corpora and naive reference implementations of the corpus operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import combinations
from math import log10

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score document row key chunk node count position slot block kept spans bytes high low id label n_links "
    "component_id n_tokens licenses rank query_id row_key rank_no text_hash a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def create_documents_df(spark: SparkSession, rows: Sequence[Document]) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def create_embeddings_df(
    spark: SparkSession, rows: Sequence[tuple], element_type: str = "float"
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def generate_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu re sa ti vo é ßa"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 2)
        ).split()
    return " ".join(words)


def generate_edge_case_documents(seed: int = 0) -> list[Document]:
    """Generate unrelated texts, near-duplicate groups and chains, a shared passage, a heavily duplicated text and edge cases."""
    rng = random.Random(seed)
    passage = generate_text(rng, 40)
    hot_text = generate_text(rng, 60)
    chain = [generate_text(rng, 120)]
    texts = [generate_text(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [
        apply_random_edits(rng, base, rng.randint(0, 4))
        for base in texts[:6]
        if len(base) > 40
        for _ in range(8)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 9))} {passage} {generate_text(rng, rng.randint(0, 9))}"
        for _ in range(25)
    ]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts += [
        *chain,
        *[hot_text] * 60,
        hot_text.upper(),
        hot_text.replace(" ", "\t \n"),
    ]
    texts += [generate_text(rng, 12_000), "ab" * 3_000, "é" * 400]
    texts += [
        None,
        None,
        "",
        " \n\t",
        "one",
        "One",
        "one two",
        "one two ",
        "É",
        "é",
        "a b",
        "a a a a a a a a",
        "\0",
    ]
    rows = list(zip(rng.sample(range(-5, 10 * len(texts)), len(texts)), texts))
    duplicate_id_rows = [rows[0], rows[0], (rows[1][0], generate_text(rng, 70))]
    return [
        *rows,
        *duplicate_id_rows,
        (None, texts[2]),
        (None, generate_text(rng, 50)),
        (None, None),
    ]


def make_invalid_vectors(first_id: int, length: int) -> list[tuple]:
    """Return rows whose vectors are null, empty or all zero, or contain a null or non-finite element."""
    ones = [1.0] * (length - 1)
    invalid_vectors = [
        None,
        [],
        [0.0] * length,
        [None, *ones],
        [float("nan"), *ones],
        [float("inf"), *ones],
    ]
    return list(enumerate(invalid_vectors * 2, first_id))


def is_valid_vector(values: list | None) -> bool:
    return (
        bool(values)
        and None not in values
        and bool(np.isfinite(values).all() and np.any(values))
    )


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingles_of(text: str | None, n: int) -> set[tuple]:
    words = tokenize_words(text)
    return (
        {tuple(words[pos : pos + n]) for pos in range(max(len(words) - n + 1, 1))}
        if words
        else set()
    )


def reference_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum ID in its connected component by comparing all pairs."""
    degrees, labels = [0] * len(ids), list(range(len(ids)))
    for left, right in combinations(range(len(ids)), 2):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if labels[left] != labels[right]:
                labels = [
                    labels[left] if label == labels[right] else label
                    for label in labels
                ]
    min_id_by_label = {}
    for row_id, label in sorted(
        ((i, label) for i, label in zip(ids, labels) if i is not None), reverse=True
    ):
        min_id_by_label[label] = row_id
    return [
        (degree, min_id_by_label.get(label)) for degree, label in zip(degrees, labels)
    ]


def reference_jaccard_groups(
    rows: Sequence[Document], n: int, threshold: float
) -> list[tuple]:
    shingle_sets, (numerator, denominator) = [
        shingles_of(text, n) for _, text in rows
    ], Fraction(str(threshold)).as_integer_ratio()

    def has_edge(left: int, right: int) -> bool:
        overlap = len(shingle_sets[left] & shingle_sets[right])
        return overlap > 0 and denominator * overlap >= numerator * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        )

    components = reference_components([doc_id for doc_id, _ in rows], has_edge)
    return [
        (row[0], len(shingles), min_id, degree)
        for row, shingles, (degree, min_id) in zip(rows, shingle_sets, components)
    ]


def reference_remove_repeats(rows: Sequence[Document], window: int) -> list[tuple]:
    """Return each row's ID, removed spans and retained bytes, tracking previously seen byte windows in a set."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        data = (row[1] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(run.span() for run in re.finditer(b"\1+", removed_mask))
        results[row] = (
            row[0],
            spans,
            bytes(
                byte for byte, is_removed in zip(data, removed_mask) if not is_removed
            ),
        )
    return [results[row] for row in rows]


def reference_lm_scores(
    rows: Sequence[Document], is_training: Callable, order: int, prior_strength: float
) -> list[tuple]:
    """Score each row with the recursive n-gram smoothing formula, without building an automaton."""
    ngram_counts = Counter()
    context_counts = Counter()

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = ["start", *tokenize_words(text), "end"]
        return [
            tuple(tokens[max(pos - order + 1, 0) : pos + 1])
            for pos in range(1, len(tokens))
        ]

    for doc_id, text in rows:
        for ngram in extract_ngrams(text) if is_training(doc_id) else ():
            ngram_counts.update(ngram[start:] for start in range(len(ngram)))
            context_counts.update(ngram[start:-1] for start in range(len(ngram)))
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / (context_counts[()] + vocab_size + 1)
        return (ngram_counts[ngram] + prior_strength * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior_strength
        )

    def score_document(doc_id: int | None, ngrams: list[tuple]) -> tuple:
        scores = sum(log10(probability(ngram[-1:])) for ngram in ngrams), sum(
            log10(probability(ngram)) for ngram in ngrams
        )
        return (
            doc_id,
            is_training(doc_id),
            len(ngrams),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in ngrams),
            context_counts[()],
            *scores,
        )

    return [score_document(doc_id, extract_ngrams(text)) for doc_id, text in rows]
