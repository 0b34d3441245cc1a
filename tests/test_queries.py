"""Compare each query with its reference SQL on sample, edge-case and empty datasets.

The edge-case data runs with the plans used for large tables, so both code paths of each operator are covered.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from threadloom.catalog import QUERIES
from threadloom.plain_sql import render_sql, sql_files

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in sql_files()]


@pytest.fixture(scope="module")
def results(request, spark, at_scale, sample_dir, odd_dir, empty_dir):
    """Yield a future per selected test case. Queries run concurrently because Spark mostly idles on tiny tables."""
    inputs = {
        "sample": (spark, sample_dir),
        "odd": (at_scale, odd_dir),
        "empty": (spark, empty_dir),
    }
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str, data: str):
        return QUERIES[name](*inputs[data]).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(request, results, name, data):
    assert_matches_sql(
        results[name, data].result(),
        render_sql(name),
        request.getfixturevalue(f"{data}_dir"),
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("data", ["empty"])
def test_query_without_reference_sql_handles_empty_input(results, name, data):
    result_table = results[name, data].result()
    if name in ("model_catalog", "serve_named_models"):
        assert set(result_table["n_rows"].to_pylist()) == {0}
    else:
        assert result_table.num_rows == 0
