"""Two-stage language identification: predict the language family, then the language within it.

Distinguishing Spanish from German is easy; distinguishing it from Galician is not. A single model for
all languages spends its capacity on the easy cases. Instead, one-vs-rest linear SVMs select the
family. Within that family, a one-vs-one SVM is trained for each pair of languages, and the language
with the most votes is chosen (Goutte, Léger and Carpuat, 2014).

Features are hashed byte n-grams. The classifiers are trained on a bounded sample; Spark then runs
inference on each partition.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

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

UNDETERMINED = "und"

# Groups of related languages, by their ISO 639-1 codes.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "romance": "ca co es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "indo-aryan": "as bn gu hi mr ne or pa sd si ur",
    "iranian": "fa ku ps tg",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt ti",
    "dravidian": "kn ml ta te",
    "austronesian": "id jv mg mi ms su tl",
    "bantu": "ln rw sn st sw xh zu",
}
LANGUAGE_TO_FAMILY = {
    code: family for family, codes in FAMILIES.items() for code in codes.split()
}

# Size limits for the training sample, the only data collected to the driver.
MAX_EXAMPLES = 4_000
MAX_EXAMPLE_BYTES = 6 * 2**20

# Each classifier has 2**FEATURE_BITS weights. Models exceeding MAX_CLASSIFIERS are rejected rather than broadcast.
FEATURE_BITS = 16
MAX_CLASSIFIERS = 1_000

NGRAM_BYTES = (2, 3, 4)
SNIPPET_CHARACTERS = 30
HINGE_COST = 10.0
MAX_EPOCHS = 30
SEED = 7

# Logistic slope that maps a margin of 1 to about 95% confidence.
CONFIDENCE_SLOPE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """Holds each family's languages, one-vs-rest weight vector, and one-vs-one weight vectors (one per language pair)."""

    members: list[list[str]]
    family_weights: np.ndarray
    duel_weights: list[np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score: the family confidence times the lowest pairwise confidence."""
        languages = np.full(len(texts), UNDETERMINED, dtype=object)
        scores = np.zeros(len(texts))
        if not self.members:
            return languages, scores
        features = _extract_features(texts)
        margins = _compute_margins(features, self.family_weights)
        families = np.where(_has_letter(texts), margins.argmax(axis=0), -1)
        for family in np.unique(families[families >= 0]):
            in_family = families == family
            predictions, min_margins = _predict_one_vs_one(
                _filter_rows(features, in_family),
                self.duel_weights[family],
                len(self.members[family]),
            )
            languages[in_family] = np.array(self.members[family], dtype=object)[
                predictions
            ]
            scores[in_family] = logistic(
                CONFIDENCE_SLOPE * margins[family, in_family]
            ) * logistic(CONFIDENCE_SLOPE * min_margins)
        return languages, scores


def train_language_model(
    documents: DataFrame,
    language_to_family: Mapping[str, str] = LANGUAGE_TO_FAMILY,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
) -> LanguageModel:
    """Train on a sample of full texts labelled by `lang`, capped at `max_examples` texts and `max_example_bytes`.

    - A tag such as `pt-BR` belongs to the family of `pt`. A language missing from `language_to_family` forms its own family.
    - Rows with a null `lang` or no letters in the text are skipped. Duplicates count once.
    """
    labelled = build_text_index(
        documents.filter(col("text").rlike(r"\p{L}")), col("lang").alias("label")
    )
    return fit_language_model(
        collect_training_sample(documents, labelled, max_examples, max_example_bytes),
        language_to_family,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` and a `score` from 0 to 1 for each input row.

    - Null texts and texts without letters get `und` with score 0, as do all texts if the model is empty.
    - Long texts are not truncated. Tied votes are broken by the larger sum of margins, then by language code.
    - Predictions depend only on `text`, so ids may be null or duplicated. Other columns are ignored.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def predict_batches(batches: arrays.Batches) -> arrays.Batches:
        for batch in arrays.rebatch_by_text_size(batches, 2**17):
            languages, scores = LanguageModel(**broadcast_model.value).predict(
                batch["text"]
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
            )

    texts = repartition_small_input(documents.select("doc_id", sanitise_text()))
    return texts.mapInArrow(
        predict_batches, f"doc_id {texts.dtypes[0][1]}, lang_pred string, score double"
    )


def fit_language_model(
    sample: pa.RecordBatch, language_to_family: Mapping[str, str]
) -> LanguageModel:
    """Fit a model on `collect_training_sample` output, adding each text's prefix as an example to help with short texts."""
    by_family: dict[str, list[str]] = {}
    for language in sorted(set(sample["label"].to_pylist())):
        code = re.split("[-_]", language.lower())[0]
        by_family.setdefault(language_to_family.get(code, code), []).append(language)
    members = list(by_family.values())
    if (
        sum(1 + len(codes) * (len(codes) - 1) // 2 for codes in members)
        > MAX_CLASSIFIERS
    ):
        raise ValueError(
            f"these language tags need more than {MAX_CLASSIFIERS} machines; clean or regroup them"
        )
    snippets = pc.utf8_slice_codeunits(sample["text"], 0, SNIPPET_CHARACTERS)
    features = SparseRows.of(
        pa.concat_arrays([sample["text"], snippets]), _extract_features
    )
    labels = np.tile(sample["label"].to_numpy(zero_copy_only=False), 2)

    def fit_classifiers(targets: list[np.ndarray]) -> np.ndarray:
        return np.array(
            [_fit_linear_svm(features, target) for target in targets], dtype=np.float32
        ).reshape(-1, 2**FEATURE_BITS)

    pairwise_targets = [
        [
            1 * (labels == positive) - (labels == negative)
            for positive, negative in combinations(codes, 2)
        ]
        for codes in members
    ]
    family_targets = [np.where(np.isin(labels, codes), 1, -1) for codes in members]
    return LanguageModel(
        members,
        fit_classifiers(family_targets),
        [fit_classifiers(targets) for targets in pairwise_targets],
    )


def _fit_linear_svm(features: SparseRows, labels: np.ndarray) -> np.ndarray:
    """Fit linear SVM weights for labels 1 and -1 with squared hinge loss, ignoring examples labelled 0.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(2**FEATURE_BITS, dtype=np.float32)
    duals = np.zeros(len(labels))
    regularisation = 0.5 / HINGE_COST
    offsets = arrays.lengths_to_offsets(features.lengths).tolist()
    rng = np.random.default_rng(SEED)
    for _ in range(MAX_EPOCHS):
        max_step = 0.0
        for example in rng.permutation(
            np.flatnonzero(labels * features.lengths)
        ).tolist():
            entries = slice(offsets[example], offsets[example + 1])
            label = float(labels[example])
            keys = features.keys[entries]
            values = features.values[entries]
            gradient = (
                label * float(weights.take(keys) @ values)
                - 1
                + regularisation * duals[example]
            )
            if step := float(max(-gradient / (1 + regularisation), -duals[example])):
                duals[example] += step
                weights[keys] += step * label * values
                max_step = max(max_step, abs(step))
        if max_step < 0.05:
            break
    return weights


def _predict_one_vs_one(
    features: SparseRows, weights: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of the language with the most votes and its minimum pairwise margin."""
    margins = np.zeros((n_languages, n_languages, len(features.lengths)))
    margins[np.triu_indices(n_languages, 1)] = _compute_margins(features, weights)
    margins -= margins.transpose(1, 0, 2).copy()
    votes = (margins > 0).sum(axis=1)
    predictions = np.where(
        votes == votes.max(axis=0), margins.sum(axis=1), -np.inf
    ).argmax(axis=0)
    margins[np.diag_indices(n_languages)] = np.inf
    return predictions, margins[predictions, :, np.arange(len(predictions))].min(axis=1)


def _compute_margins(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return the margins as an array of shape (n_classifiers, n_rows)."""
    margins = [
        features.sums(weight_vector.take(features.keys) * features.values)
        for weight_vector in weights
    ]
    return np.array(margins).reshape(len(weights), len(features.lengths))


def _filter_rows(rows: SparseRows, row_mask: np.ndarray) -> SparseRows:
    entry_mask = np.repeat(row_mask, rows.lengths)
    return SparseRows(
        rows.lengths[row_mask], rows.keys[entry_mask], rows.values[entry_mask]
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)


def _extract_features(texts: pa.Array) -> SparseRows:
    """Encode each text as the square roots of its hashed byte n-grams' relative frequencies, giving unit L2 norm."""
    data, lengths = normalise_texts(texts)
    entry_dtype = np.uint32 if len(texts) <= 2 ** (32 - FEATURE_BITS) else np.uint64
    row_prefixes = np.arange(len(texts), dtype=entry_dtype) << FEATURE_BITS
    prefixes = np.repeat(row_prefixes, lengths)
    keep_mask = (data != SPACE) | arrays.is_run_start(data, prefixes)
    prefixes = prefixes[keep_mask]
    windows = arrays.sliding_uint64_view(data[keep_mask]).astype(np.uint32)
    entries = []
    for n in NGRAM_BYTES:
        starts = slice(0, max(len(prefixes) - n + 1, 0))
        hashes = (windows[starts] & np.uint32(arrays.BYTE_MASKS[n])) * np.uint32(
            arrays.GOLDEN >> 32
        )
        entries.append(
            (prefixes[starts] | hashes >> 32 - FEATURE_BITS)[
                prefixes[starts] == prefixes[n - 1 :]
            ]
        )
    entries, counts = np.unique(np.concatenate(entries), return_counts=True)
    n_entries = np.diff(np.searchsorted(entries, row_prefixes), append=len(entries))
    ngram_counts = SparseRows(
        n_entries, entries.astype(np.uint16), counts.astype(np.float32)
    )
    totals = np.repeat(ngram_counts.sums(counts).astype(np.float32), n_entries)
    return SparseRows(
        n_entries, ngram_counts.keys, np.sqrt(ngram_counts.values / totals)
    )
