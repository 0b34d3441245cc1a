"""The model build: test the base models, then write each table whose inputs passed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from threadloom.functions.text import DEFAULT_STOP_WORDS, StopWords
from threadloom.operators.sizes import materialize_narrow
from threadloom.operators.tfidf import compute_tfidf
from threadloom.plans.models import descriptions, views
from threadloom.plans.models.base import base_comments, base_posts, check_keys
from threadloom.plans.models.descriptions import (
    COMMENTS_VIEW,
    POSTS_VIEW,
    SCORES,
    TFIDF,
    VOCABULARY,
)
from threadloom.plans.models.hotness import score_posts
from threadloom.plans.models.threads import THREAD_KEY, count_thread_words
from threadloom.plans.models.vocabulary import build_vocabulary_from_models
from threadloom.session import run_concurrently
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage.scratch import scratch_scope
from threadloom.storage.tables import empty_table, with_descriptions
from threadloom.storage.warehouse import Warehouse

TEST_RESULTS = "test_results"

# The column whose sum serves as each table's control total.
MEASURE_COLUMNS = {SCORES: "score_adjusted", TFIDF: "tfidf", VOCABULARY: "word_score"}


@dataclass(frozen=True)
class Build:
    """The outcome of one build: its test results, its base views, and the tables that it wrote."""

    tests: DataFrame
    failed_tests: list[str]
    views: dict[str, DataFrame]
    tables: dict[str, DataFrame]

    def report(self) -> DataFrame:
        """Return one row per view, test and table, with its status, row count (failure count for tests) and control total."""
        view_rows = self.tests.filter("endswith(test_name, '_not_null')").selectExpr(
            f"IF(startswith(test_name, '{SUBMISSIONS.name}'), '{POSTS_VIEW}', '{COMMENTS_VIEW}') AS node",
            "'view' AS kind",
            "'built' AS status",
            "n_rows",
        )
        test_rows = self.tests.selectExpr(
            "test_name AS node",
            "'test' AS kind",
            "IF(passed, 'pass', 'fail') AS status",
            "n_failures AS n_rows",
        )
        report_dfs = [view_rows, test_rows, *map(self._table_row, MEASURE_COLUMNS)]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            report_dfs,
        )

    def _table_row(self, name: str) -> DataFrame:
        node_exprs = [f"'{name}' AS node", "'table' AS kind"]
        if name not in self.tables:
            return self.tests.sparkSession.range(1).selectExpr(
                *node_exprs, "'skipped' AS status", "double(NULL) AS total"
            )
        total_expr = f"coalesce(sum({MEASURE_COLUMNS[name]}), 0) AS total"
        return self.tables[name].selectExpr(
            *node_exprs, "'built' AS status", "count(*) AS n_rows", total_expr
        )


def write_model(
    warehouse: Warehouse, name: str, df: DataFrame, label: str | None = None
) -> DataFrame:
    """Overwrite a model table, including its table and column descriptions, and return a scan of the new version."""
    annotated_df = with_descriptions(df, descriptions.COLUMN_DESCRIPTIONS)
    return warehouse.model(name).replace(
        annotated_df, label, descriptions.TABLE_DESCRIPTIONS[name]
    )


def write_tfidf(
    warehouse: Warehouse, tfidf: DataFrame, label: str | None = None
) -> DataFrame:
    """Overwrite the TF-IDF table. Each file is sorted by word to enable data skipping in topic lookups."""
    return write_model(warehouse, TFIDF, tfidf.sortWithinPartitions("word"), label)


def build(
    warehouse: Warehouse,
    raw_posts: DataFrame,
    raw_comments: DataFrame,
    stop_words: StopWords = DEFAULT_STOP_WORDS,
    update_tfidf: Callable[[], DataFrame] | None = None,
) -> Build:
    """Run and record all tests, rebuild the tables whose upstream tests passed, and register all models as views.

    Every table depends on the posts; all but the scores also depend on the comments. A skipped table
    keeps its last good version. If given, `update_tfidf` is called instead of the default TF-IDF rebuild.
    """
    posts = views.register_base_view(POSTS_VIEW, raw_posts)
    comments = views.register_base_view(COMMENTS_VIEW, raw_comments)
    test_results = warehouse.model(TEST_RESULTS).replace(check_keys(posts, comments))
    failed_tests = sorted(
        row.test_name for row in test_results.filter("NOT passed").collect()
    )
    scores_writer = partial(_write_scores, warehouse, posts)
    tfidf_writer = update_tfidf or partial(
        _write_weights, warehouse, posts, comments, stop_words
    )
    tables = {}
    with scratch_scope():
        if not failed_tests:
            tables[SCORES], tables[TFIDF] = run_concurrently(
                warehouse.spark, scores_writer, tfidf_writer
            )
            tables[VOCABULARY] = _write_vocabulary(warehouse)
        elif not any(name.startswith(SUBMISSIONS.name) for name in failed_tests):
            tables[SCORES] = scores_writer()
    views.register_model_tables(warehouse)
    return Build(
        test_results, failed_tests, {POSTS_VIEW: posts, COMMENTS_VIEW: comments}, tables
    )


def build_from(
    warehouse: Warehouse,
    layer: str = views.PUBLISHED,
    stop_words: StopWords = DEFAULT_STOP_WORDS,
    update_tfidf: Callable[[], DataFrame] | None = None,
) -> Build:
    """Run `build` on the latest published tables or on the stores, and persist the base views for later sessions."""
    result = build(
        warehouse, *views.read_raw_tables(warehouse, layer), stop_words, update_tfidf
    )
    views.save_base_views(warehouse, layer)
    return result


def run_model(
    warehouse: Warehouse, name: str, stop_words: StopWords = DEFAULT_STOP_WORDS
) -> DataFrame:
    """Rebuild only the named table, without running tests, from the current stores or the latest upstream tables.

    Fails if the name is unknown or an upstream table has never been built.
    """

    def read_posts() -> DataFrame:
        return base_posts(warehouse.store(SUBMISSIONS).read())

    writers = {
        SCORES: lambda: _write_scores(warehouse, read_posts()),
        TFIDF: lambda: _write_weights(
            warehouse,
            read_posts(),
            base_comments(warehouse.store(COMMENTS).read()),
            stop_words,
        ),
        VOCABULARY: lambda: _write_vocabulary(warehouse),
    }
    if name not in writers:
        raise ValueError(
            f"there is no model table {name}; there are {', '.join(writers)}"
        )
    with scratch_scope():
        return views.register_view(writers[name](), name)


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the current row count (`kept_rows`) of each model table (`node`), omitting tables that were never built."""
    counts = [
        warehouse.model(name)
        .read()
        .selectExpr(f"'{name}' AS node", "count(*) AS kept_rows")
        for name in MEASURE_COLUMNS
        if warehouse.model(name).exists()
    ]
    return reduce(
        DataFrame.unionByName,
        counts,
        empty_table(warehouse.spark, "node string, kept_rows bigint"),
    )


def _write_scores(warehouse: Warehouse, posts: DataFrame) -> DataFrame:
    return write_model(warehouse, SCORES, score_posts(posts))


def _write_weights(
    warehouse: Warehouse, posts: DataFrame, comments: DataFrame, stop_words: StopWords
) -> DataFrame:
    return write_tfidf(
        warehouse,
        compute_tfidf(
            materialize_narrow(count_thread_words(posts, comments, stop_words)),
            THREAD_KEY,
        ),
    )


def _write_vocabulary(warehouse: Warehouse) -> DataFrame:
    vocabulary = build_vocabulary_from_models(
        warehouse.model(TFIDF).read(), warehouse.model(SCORES).read()
    )
    return write_model(warehouse, VOCABULARY, vocabulary)
