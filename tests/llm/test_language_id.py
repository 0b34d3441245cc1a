"""Test language identification on held-out texts. The "languages" are synthetic syllable mixes."""

from __future__ import annotations

import random

import pytest

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from threadloom.llm.language_id import identify_languages, train_language_model

# Languages in the same family share all but two syllables.
SYLLABLES = {
    "es": "la de que os ra men te co ña ción",
    "pt-BR": "la de que os ra men te co ão nh",
    "gl": "la de que os ra men te co xe ll",
    "de": "en er ge be st ver an in sch ß",
    "nl": "en er ge be st ver an in ij aa",
    "ru": "по на ст ов ен ни ко ра",
    "zh": "的 一 是 不 了 人 我 在",
}


def generate_examples(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [10, 1, 1, 3, 1, 1, 1], k=n)
    return [
        (i, generate_text(rng, rng.randint(12, 80), SYLLABLES[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def trained(spark, rows, **train_kwargs):
    documents = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")
    )
    return train_language_model(documents, **train_kwargs)


@pytest.fixture(scope="module")
def model(at_scale):
    edge_case_rows = [
        (None, "la ción", "es"),
        (1, None, "fi"),
        (2, "12 34", "fi"),
        (3, "unlabelled", None),
    ]
    return trained(
        at_scale, generate_examples(0, 600) * 2 + edge_case_rows, max_examples=250
    )


def test_trains_one_classifier_per_family_and_per_pair_within_family(model):
    assert model.members == [["de", "nl"], ["es", "gl", "pt-BR"], ["ru"], ["zh"]]
    assert len(model.family_weights) == 4 and list(map(len, model.duel_weights)) == [
        1,
        3,
        0,
        0,
    ]


def test_distinguishes_similar_languages_on_held_out_texts(at_scale, model):
    rows = generate_examples(1, 500)
    predictions = identify_languages(
        create_documents_df(at_scale, [row[:2] for row in rows]), model
    ).collect()
    assert sum(row.lang_pred == rows[row.doc_id][2] for row in predictions) >= 490
    assert len(predictions) == 500 and all(0 < row.score <= 1 for row in predictions)


def test_handles_edge_cases_and_long_text_with_foreign_prefix(spark, model):
    rng = random.Random(2)
    long_text = (
        generate_text(rng, 2_000, SYLLABLES["es"])
        + " "
        + generate_text(rng, 40_000, SYLLABLES["nl"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 — 🙂 ½ ́"),
        (None, "ПОНА"),
        (4, "一"),
        (4, "一"),
        (5, long_text),
    ]
    result_df = identify_languages(create_documents_df(spark, rows), model)
    expected = [
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (None, "ru"),
        (4, "zh"),
        (4, "zh"),
        (5, "nl"),
    ]
    assert to_multiset(result_df.select("doc_id", "lang_pred")) == to_multiset(expected)
    assert result_df.filter("(lang_pred = 'und') != (score = 0)").isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([(1, "only one", "en")], "en")]
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = trained(spark, rows)
    assert (
        identify_languages(create_documents_df(spark, [(1, "anything")]), model)
        .first()
        .lang_pred
        == expected
    )
    assert identify_languages(create_documents_df(spark, []), model).count() == 0
