"""Tests for the toxicity classifier on held-out texts. All sentences and insults are synthetic test data."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from threadloom.llm.common.features import build_text_index, collect_training_sample
from threadloom.llm.toxicity import (
    Penalties,
    generate_counterfactual_pairs,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)

INSULTS = ["dunderhead", "nincompoop", "blockhead", "Dummköpfe"]


def generate_examples(seed: int, num_rows: int) -> list[tuple[int, str, int]]:
    rng, rows = random.Random(seed), []
    for doc_id in range(num_rows):
        words = generate_text(rng, rng.randint(5, 200)).split()
        toxic = int(rng.random() < 0.15)
        words += rng.choices(INSULTS, k=2 * toxic)
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), toxic))
    return rows


def trained(spark, rows, **train_kwargs):
    labels_df = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, _, toxic in rows], "doc_id long, toxic int"
    )
    return train_toxicity(
        create_documents_df(spark, [row[:2] for row in rows]),
        with_conflicting_columns(labels_df),
        **train_kwargs,
    )


@pytest.fixture(scope="module")
def model(at_scale):
    edge_case_rows = [
        (None, "blockhead", 0),
        (900, None, 1),
        (901, "", 0),
        (902, "ka lo", None),
        (903, "mi", 0),
        (903, "mi", 1),
    ]
    return trained(at_scale, generate_examples(0, 500) + edge_case_rows)


def test_drops_only_toxic_held_out_texts(spark, model):
    rows = generate_examples(1, 300)
    documents_df = create_documents_df(spark, [row[:2] for row in rows])
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        row[:2] for row in rows if not row[2]
    )


def test_detects_insults_at_end_of_long_text_and_across_case_and_inflection(model):
    clean_text = generate_text(random.Random(2), 20_000)
    texts = [
        clean_text,
        clean_text + " " + " ".join(INSULTS * 5),
        "“NINCOMPOOPS”, DUMMKÖPFEN, blockheaded dunderheads!",
    ]
    assert (model.scores(pa.array(texts)) >= 0.5).tolist() == [False, True, True]


def test_edge_case_documents_score_below_threshold(at_scale, model):
    documents_df = create_documents_df(at_scale, generate_edge_case_documents())
    scored_rows = score_toxicity(documents_df, model).collect()
    assert to_multiset(row.document for row in scored_rows) == to_multiset(documents_df)
    assert all(0 <= row.score < 0.5 for row in scored_rows)
    assert {row.score for row in scored_rows if not row.document.text} == {
        min(row.score for row in scored_rows)
    }


def test_counterfactual_penalty_prevents_false_positives_on_identity_terms(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(600):
        toxic = doc_id % 4 == 0
        group = rng.choice(["gay", "muslim"] if toxic else ["tall", "local", "new"])
        noun = rng.choice(
            INSULTS if toxic and doc_id % 40 else ["baker", "teacher", "plumber"]
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 6)}. My {group} neighbour is a {noun}.",
                int(toxic),
            )
        )
    neutral_texts = [
        f"My {group} neighbour is a baker." for group in ("gay", "muslim", "straight")
    ]
    texts = pa.array([*neutral_texts, "A blockhead."])
    baseline_scores = trained(
        spark, rows, penalties=Penalties(counterfactual=0)
    ).scores(texts)
    debiased_scores = trained(spark, rows).scores(texts)
    assert min(baseline_scores[:2]) > 0.5 > baseline_scores[2]
    assert (
        max(debiased_scores[:3]) < 0.5 < debiased_scores[3]
        and max(debiased_scores[:3]) - min(debiased_scores[:3]) < 0.1
    )


def test_counterfactual_pairs_require_whole_word_identity_terms():
    pairs = set(
        generate_counterfactual_pairs(
            ["A manual. The Man and a woman left!\nNothing."], ["man", "woman"]
        )
    )
    assert pairs == {("The Man and a woman left!", "The woman and a man left!")}


def test_training_sample_respects_limits_and_retains_minority_class(spark):
    rows = [
        (i, f"text {i:04}", "rare" if i < 5 else "common") for i in range(1_000)
    ] + [(0, "x" * 5_000, "rare")]
    documents_df = spark.createDataFrame(
        rows * 2, "doc_id long, text string, label string"
    )
    sample = collect_training_sample(
        documents_df,
        build_text_index(documents_df, "label"),
        max_rows=60,
        max_bytes=450,
    ).to_pandas()
    assert (
        len(sample) == sample.text.nunique() == 50
        and (sample.label == "rare").sum() == 5
    )
    assert sample.groupby("label").weight.sum().to_dict() == pytest.approx(
        {"common": 995, "rare": 6}
    )


@pytest.mark.parametrize("rows", [[], [(1, "only kind words", 0)]])
def test_model_trained_without_toxic_examples_drops_nothing(spark, rows):
    model = trained(spark, rows)
    assert (
        drop_toxic(
            create_documents_df(spark, [(1, "blockhead"), (2, None)]), model
        ).count()
        == 2
    )
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_model_trained_only_on_toxic_examples_retains_unrelated_texts(spark):
    model = trained(
        spark, [(doc_id, "blockhead " * doc_id, 1) for doc_id in range(1, 9)]
    )
    documents_df = create_documents_df(
        spark, [(1, "blockhead"), (2, None), (3, ""), (4, "only kind words")]
    )
    assert to_multiset(drop_toxic(documents_df, model).select("doc_id")) == to_multiset(
        [(2,), (3,), (4,)]
    )
