"""Tests that the number of rows sorted or aggregated per task stays bounded as the input grows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, input_file_name, lit, spark_partition_id

from tests.stages import recorded_stages
from tests.support import (
    assert_matches_sql,
    make_comment,
    post,
    create_comments_df,
    create_posts_df,
    collect_sorted_tuples,
)
from threadloom.catalog import QUERIES
from threadloom.operators import quality
from threadloom.operators.sizes import (
    PARTITION_BYTES_SETTING,
    NARROW_WRITE_OPTIONS,
    estimate_size_bytes,
    estimate_input_bytes,
)
from threadloom.operators.skew import HOT_ROWS_SETTING
from threadloom.operators.tfidf import (
    count_words,
    filter_term_rows,
    tfidf,
    compute_tfidf,
    compute_word_statistics,
)
from threadloom.operators.vectors import find_nearest_neighbours, normalize_vectors
from threadloom.plain_sql import render_sql
from threadloom.plans.dashboard.search import build_inverted_index
from threadloom.plans.dashboard.trends import get_trending_words
from threadloom.plans.dashboard.words import build_keyword_edges
from threadloom.plans.learning.themes import (
    MAX_FEATURES,
    _build_features,
    cluster_threads,
)
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.build import build
from threadloom.plans.models.communities import CommunityModels
from threadloom.plans.models.descriptions import TFIDF
from threadloom.plans.models.vocabulary import compute_new_post_tfidf
from threadloom.storage.scratch import materialize
from threadloom.storage.tables import Table
from threadloom.storage.warehouse import Warehouse

DIGITS_TO_LETTERS_SQL = "translate(string({}), '0123456789', 'abcdefghij')"


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a session with an 8 KiB target partition size and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set(PARTITION_BYTES_SETTING, "8192")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def texts(spark: SparkSession, n_rows: int, n_files: int = 3) -> DataFrame:
    """Return a materialized DataFrame of `n_rows` texts with 40 distinct words each."""
    word_expr = "'x' || " + DIGITS_TO_LETTERS_SQL.format(
        "pmod(hash(id, n), 50) * 40 + n"
    )
    text_expr = f"concat_ws(' ', transform(sequence(0, 39), n -> {word_expr})) AS text"
    return materialize(spark.range(0, n_rows, 1, n_files).selectExpr("id", text_expr))


def most_received(df: DataFrame) -> int:
    with recorded_stages(df.sparkSession) as stages:
        materialize(df)
    return max(stage.most_received for stage in stages)


def test_word_count_task_size_stays_bounded_as_input_grows(session):
    small_df, large_df = (
        count_words(texts(session, n), "id", hot=None) for n in (500, 2_000)
    )
    assert most_received(large_df) < 1.5 * most_received(small_df)
    assert collect_sorted_tuples(
        filter_term_rows(large_df).groupBy("occurrences", "words_in_doc").count()
    ) == [(1, 40, 80_000)]


def test_vocabulary_join_without_broadcast_has_bounded_task_size(session):
    counts_df = materialize(count_words(texts(session, 2_000), "id", hot=None))
    assert most_received(compute_tfidf(counts_df, "id")) < 80_000 / 8


def test_word_counts_use_small_files_to_limit_rows_scanned_per_task(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    weights_df = tfidf(texts(session, 7_000), "text")
    rows_per_task = [
        n
        for _, n in collect_sorted_tuples(
            weights_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(rows_per_task) == 280_000 and max(rows_per_task) <= 2**16


def test_input_estimate_is_not_inflated_by_joins_or_unknown_size_sources(spark):
    texts_df = texts(spark, 10)
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    joined_df = texts_df.join(texts_df.toDF("id", "other"), "id").join(
        unknown_size_df, "id"
    )
    assert estimate_input_bytes(joined_df) == 2 * estimate_size_bytes(texts_df)


@pytest.mark.parametrize("name", ["monthly_top_words"])
def test_partition_size_does_not_affect_query_results(session, odd_dir, name):
    assert_matches_sql(QUERIES[name](session, odd_dir), render_sql(name), odd_dir)


@pytest.fixture
def by_hundreds(spark, monkeypatch) -> SparkSession:
    """Return a session that reads one file per task, with narrow writes capped at 100 rows per file."""
    monkeypatch.setitem(NARROW_WRITE_OPTIONS, "maxRecordsPerFile", "100")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    return session


def create_400_word_thread(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    body = " ".join(f"x{chr(97 + n // 20)}{chr(97 + n % 20)}" for n in range(400))
    return create_posts_df(spark, post("a")), create_comments_df(
        spark, make_comment("a", "a", body)
    )


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [
        n
        for _, n in collect_sorted_tuples(
            df.select(input_file_name().alias("file")).groupBy("file").count()
        )
    ]


def test_community_tfidf_sort_has_bounded_task_size(by_hundreds):
    by_hundreds.conf.set(PARTITION_BYTES_SETTING, "1024")
    by_hundreds.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    (posts_df, comments_df), models = create_400_word_thread(
        by_hundreds
    ), CommunityModels(Warehouse.fresh(by_hundreds))
    models.build(base_posts(posts_df, "community"), base_comments(comments_df))
    assert max(count_rows_per_file(models.read(TFIDF))) <= 100


def test_full_build_tfidf_sort_has_bounded_task_size(by_hundreds):
    build_result = build(
        Warehouse.fresh(by_hundreds), *create_400_word_thread(by_hundreds)
    )
    assert count_rows_per_file(build_result.tables[TFIDF]) == [100] * 4


def create_word_usage_df(
    spark: SparkSession, n_rows: int, *extra_exprs: str
) -> DataFrame:
    """Return `n_rows` (submission_id, word) rows, 20 per thread, with `extra_exprs` as additional columns."""
    word_expr = "string(pmod(hash(id), 50) * 20 + id % 20) AS word"
    return spark.range(n_rows).selectExpr(
        "string(id DIV 20) AS submission_id", word_expr, *extra_exprs
    )


def most_scanned(df: DataFrame) -> int:
    with recorded_stages(df.sparkSession) as stages:
        materialize(df)
    return max(stage.most_scanned for stage in stages)


def test_trending_word_count_has_bounded_task_size(by_hundreds):
    assert (
        most_scanned(
            get_trending_words(
                create_word_usage_df(
                    by_hundreds, 600, "DATE '2024-01-01' AS creation_date"
                )
            )
        )
        == 100
    )


def test_normalized_vector_scan_has_bounded_task_size(by_hundreds):
    assert (
        most_scanned(
            normalize_vectors(
                create_word_usage_df(by_hundreds, 600, "1D").toDF(
                    "item", "word", "weight"
                )
            )
        )
        == 100
    )


def test_partition_size_does_not_affect_nearest_neighbours(spark, session):
    def collect_neighbours(spark_session: SparkSession) -> list[tuple]:
        vectors_df = normalize_vectors(
            create_word_usage_df(spark_session, 6_000, "sqrt(id + 1)").toDF(
                "item", "word", "weight"
            )
        )
        return collect_sorted_tuples(
            find_nearest_neighbours(vectors_df, 5), "item", "neighbour"
        )

    assert collect_neighbours(session) == collect_neighbours(spark) != []


def test_thread_clustering_has_bounded_task_size(session):
    weights_df = materialize(
        create_word_usage_df(
            session, 16_000, "2L AS docs_with_word", "sqrt(id + 1) AS tfidf"
        )
    )
    assert cluster_threads(weights_df, k=2).threads.count() == 800
    _, features_df = _build_features(
        weights_df.selectExpr("submission_id AS item", "word", "tfidf AS weight"),
        MAX_FEATURES,
    )
    assert 20 * max(count_rows_per_file(features_df)) < 16_000 / 4


def test_inverted_index_ranking_has_bounded_task_size(by_hundreds):
    counts_df = create_word_usage_df(
        by_hundreds, 600, "1L AS occurrences", "20L AS words_in_doc", "0.05D AS tf"
    )
    assert most_scanned(build_inverted_index(counts_df)) == 100


def create_unique_records_df(spark: SparkSession, n_rows: int) -> DataFrame:
    """Return a materialized DataFrame of `n_rows` rows with unique ids."""
    return materialize(
        spark.range(0, n_rows, 1, 3).selectExpr("id", "sha2(string(id), 256) AS body")
    )


def test_range_partition_size_stays_bounded_as_table_grows(session, tmp_path):
    small_df, large_df = (
        Table(session, str(tmp_path / str(n)), ["id"]).replace(
            create_unique_records_df(session, n)
        )
        for n in (4_000, 16_000)
    )
    assert max(count_rows_per_file(large_df)) < 1.5 * max(count_rows_per_file(small_df))
    assert collect_sorted_tuples(large_df) == collect_sorted_tuples(
        create_unique_records_df(session, 16_000)
    )


def test_merge_on_read_has_bounded_task_size(session, tmp_path):
    table = Table(session, str(tmp_path), ["id"])
    df = create_unique_records_df(session, 16_000)
    table.replace(df)
    table.upsert(df.filter("id % 10 = 0").withColumn("body", lit("new")))
    assert most_received(table.read()) < 16_000 / 8
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        df.selectExpr("id", "IF(id % 10 = 0, 'new', body) AS body")
    )


def create_invalid_records_df(spark: SparkSession) -> DataFrame:
    """Return 16,000 rows in which 4,000 have a null id, 4,000 share one id, and one other id appears twice."""
    spark.conf.set(HOT_ROWS_SETTING, "1000")
    invalid_id_expr = "CASE WHEN id < 4000 THEN NULL WHEN id < 8000 THEN 0 ELSE greatest(id, 8001) END"
    return create_unique_records_df(spark, 16_000).withColumn(
        "id", expr(invalid_id_expr)
    )


def test_uniqueness_check_has_bounded_task_size(session):
    result_df = quality.check_unique(create_invalid_records_df(session), "id")
    assert most_received(result_df) < 1_000
    assert collect_sorted_tuples(result_df) == [(16_000, 2)]


def test_key_violation_count_has_bounded_task_size(session):
    invalid_df = create_invalid_records_df(session)
    with recorded_stages(session) as stages:
        assert quality.count_key_violations(invalid_df, "id", ["id", "body"]) == {
            "id_repeated": 2,
            "id_null": 4_000,
        }
    assert max(stage.most_received for stage in stages) < 1_000


def test_keyword_pair_count_has_bounded_task_size(session):
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # 1,000 threads with ten words each; only the first and last threads share words.
    weights_df = session.range(10_000).selectExpr(
        "id DIV 10 AS submission_id", "string(id % 9990) AS word", "1D AS tfidf"
    )
    with recorded_stages(session) as stages:
        edges = collect_sorted_tuples(build_keyword_edges(weights_df))
    assert max(stage.most_received for stage in stages) < 45_000 / 8
    assert edges == [
        (str(src), str(dst)) for src in range(10) for dst in range(10) if src != dst
    ]


def test_new_post_tfidf_has_bounded_task_size(session):
    texts_df = texts(session, 2_000)
    word_stats_df = materialize(
        compute_word_statistics(count_words(texts_df, "id", hot=None))
    )
    posts_df = texts_df.selectExpr(
        "id", "true AS is_self", "'' AS title", "text AS selftext"
    )
    weights_df = compute_new_post_tfidf(posts_df, word_stats_df)
    assert most_received(weights_df) < 80_000 / 8
    assert collect_sorted_tuples(weights_df.groupBy("tf").count()) == [(1 / 40, 80_000)]
