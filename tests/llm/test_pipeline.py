"""Tests for each pipeline stage and for the queries on the sample tables. The insults are synthetic test data."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import support
from tests.llm.support import to_multiset, generate_text, with_conflicting_columns
from threadloom.llm import bpe, queries
from threadloom.llm.common.frames import SHUFFLE_CLEANUP_CONF
from threadloom.llm.lm_scoring import PRIOR_STRENGTH
from threadloom.storage.scratch import materialize, get_scratch_root

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "toxic": "int32"})

PASSAGE = generate_text(random.Random(1), 60)


def write_input_tables(
    data_dir: Path, documents: list[tuple], labels: list[tuple]
) -> str:
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", LABELS_SCHEMA, labels),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus: IDs below 200 are clean, 2xx are toxic, 3xx are duplicates and 4xx share a passage."""
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(197)} | {
        197: generate_text(rng, 30_000),
        198: None,
        199: "",
    }
    texts |= {
        doc_id: f"dunderhead {generate_text(rng, 80)} nincompoop"
        for doc_id in range(200, 240)
    }
    texts |= {300: texts[1], 301: texts[2] + " extra", 302: texts[3].replace(" ", "\n")}
    texts |= {
        doc_id: f"{generate_text(rng, 40)} {doc_id}{PASSAGE}{doc_id % 10}"
        for doc_id in range(400, 404)
    }
    rows = [
        (i, text, None, "hot" if i < 150 else [None, "a"][i % 2], None)
        for i, text in texts.items()
    ]
    rows += [rows[160], (None, generate_text(rng, 50), "en", "a", 1)]
    labels = [(i, int(i >= 200)) for i in range(0, 240, 2)] + [(None, 1), (5, None)]
    return write_input_tables(tmp_path_factory.mktemp("planted"), rows, labels)


def test_each_stage_applies_only_expected_changes(at_scale, planted_dir):
    docs_df = with_conflicting_columns(
        at_scale.read.parquet(f"{planted_dir}/documents.parquet")
    )
    columns = docs_df.columns
    input_texts = {row.doc_id: row.text for row in docs_df.collect()}
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(at_scale, docs_df, planted_dir))
        stage_outputs[name] = docs_df.collect()
    ids_by_stage = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in stage_outputs.items()
    }
    unique_ids = Counter([*range(200), *range(400, 404), None])
    assert ids_by_stage["toxicity"] == unique_ids + Counter([160, 300, 301, 302])
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["repeated_passages"]
        == unique_ids
    )
    texts = {row.doc_id: row.text for row in stage_outputs["repeated_passages"]}
    assert texts == {i: input_texts[i] for i in unique_ids} | {
        i: input_texts[i].replace(PASSAGE, "") for i in (401, 402, 403)
    }
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in stage_outputs["repeated_passages"]
    )
    assert Counter(row.source for row in stage_outputs["source_mixing"]) == {
        "hot": 72,
        "a": 28,
        None: 27,
    }
    assert sorted(row.position for row in stage_outputs["tokenization"]) == list(
        range(127)
    )
    decoded_df = bpe.decode(docs_df, bpe.load_standard_vocabulary())
    assert to_multiset(decoded_df) == to_multiset(
        (row.doc_id, (row.text or "").encode())
        for row in stage_outputs["source_mixing"]
    )


def test_tokenize_position_preserves_source_mixing_order(at_scale, planted_dir):
    mixed_df = corpus_pipeline.mix_sources(
        at_scale, at_scale.read.parquet(f"{planted_dir}/documents.parquet"), ""
    )
    tokens_df = corpus_pipeline.tokenize(at_scale, materialize(mixed_df), planted_dir)
    assert (
        tokens_df.orderBy("position").select("doc_id").collect()
        == mixed_df.select("doc_id").collect()
    )


def test_run_removes_intermediate_data_and_restores_session_config(spark, planted_dir):
    scratch_dir = Path(get_scratch_root(spark))
    initial_count = len(list(scratch_dir.iterdir()))
    original_conf = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    assert corpus_pipeline.run(spark, planted_dir).count() == 127
    assert (
        len(list(scratch_dir.iterdir())) == initial_count + 1
        and spark.conf.get(SHUFFLE_CLEANUP_CONF) == original_conf
    )


def test_run_handles_empty_tables(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_input_tables(tmp_path, [], []))
    assert (
        result_df.columns
        == ["doc_id", "position", "n_tokens", "token_ids", "decoded_sha256"]
        and result_df.isEmpty()
    )


@pytest.fixture(scope="module")
def sample_rows(sample_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]


def test_exact_queries_match_reference_on_sample_tables(spark, sample_dir, sample_rows):
    assert to_multiset(queries.jaccard_components(spark, sample_dir)) == to_multiset(
        support.reference_jaccard_groups(sample_rows, 4, 0.85)
    )
    expected_digests = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (_, text), (doc_id, spans, retained_bytes) in zip(
            sample_rows, support.reference_remove_repeats(sample_rows, 100)
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected_digests
    )
    decoded_df = queries.bpe_round_trip(spark, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in sample_rows
    )
    expected_scores = support.reference_lm_scores(
        sample_rows, lambda i: crc32(str(i).encode()) % 7 != 2, 3, PRIOR_STRENGTH
    )
    for row, (doc_id, in_training_set, *metrics) in zip(
        sorted(queries.lm_scores(spark, sample_dir).collect()), sorted(expected_scores)
    ):
        assert list(row) == pytest.approx([doc_id, not in_training_set, *metrics])


def test_classifiers_meet_quality_thresholds_on_held_out_documents(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    documents_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    toxicity_df = (
        queries.toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        toxicity_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        > 0.9
    )
    languages_df = (
        queries.document_languages(spark, data_dir)
        .filter("held_out")
        .join(documents_df, "doc_id")
    )
    assert languages_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98
