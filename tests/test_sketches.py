"""Tests that approximate query results stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import connect_duckdb, collect_sorted_tuples
from threadloom.plain_sql import expand_sql_references
from threadloom.plans.activity import queries, sketches


@pytest.fixture(params=["sample", "odd"])
def inputs(request, spark, at_scale, sample_root, odd_dir) -> tuple:
    return (
        (spark, str(sample_root / "sf0.1"))
        if request.param == "sample"
        else (at_scale, odd_dir)
    )


def query_exact_values(data_dir: str, sql: str) -> dict:
    """Run the query in DuckDB and return each row's last column, keyed by a tuple of its other columns."""
    return {
        row[:-1]: row[-1]
        for row in connect_duckdb(data_dir).sql(expand_sql_references(sql)).fetchall()
    }


def rank_error(sorted_values: list[int], value: int, quantile: float) -> float:
    """Return the distance between the quantile's target rank and the closest 1-based rank of `value`."""
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return min(abs(rank - quantile * len(sorted_values)) for rank in ranks)


def test_approx_distinct_quantiles_within_error_bounds(inputs):
    exact_values = query_exact_values(
        inputs[1],
        """SELECT feature, list(x ORDER BY x) FROM (
               SELECT 'post_upvotes' AS feature, ups AS x FROM raw_submissions
               UNION SELECT 'post_comments', num_comments FROM raw_submissions
               UNION SELECT 'comment_upvotes', ups FROM raw_comments
           ) WHERE x IS NOT NULL GROUP BY feature""",
    )
    rows = collect_sorted_tuples(queries.approx_distinct_quantiles(*inputs))
    for (feature,), sorted_values in exact_values.items():
        boundaries = [boundary for name, _, boundary in rows if name == feature]
        assert len(boundaries) == 101 and boundaries == sorted(boundaries)
        assert (boundaries[0], boundaries[100]) == (sorted_values[0], sorted_values[-1])
        assert all(
            rank_error(sorted_values, x, pct / 100) <= 0.01 * len(sorted_values) + 1
            for pct, x in enumerate(boundaries)
        )


def test_approx_reply_delays_within_error_bounds(inputs):
    exact_delays = query_exact_values(
        inputs[1],
        """SELECT c.community, date_trunc('month', make_timestamp(c.created_utc * 1000000))::DATE,
                  CASE WHEN is_post THEN 'post' ELSE 'comment' END, list_sort(list(c.created_utc - p.created_utc))
           FROM raw_comments c JOIN {{ contributions }} p ON p.name = c.parent_id
           WHERE c.created_utc >= p.created_utc GROUP BY ALL""",
    )
    rows = collect_sorted_tuples(queries.approx_reply_delays(*inputs))
    assert {row[:3]: row[3] for row in rows} == {
        group: len(delays) for group, delays in exact_delays.items()
    }
    for row in rows:
        for value, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            assert (
                rank_error(exact_delays[row[:3]], value, quantile) <= 0.005 * row[3] + 1
            )


def test_approx_distinct_commenters_within_error_bounds(inputs):
    exact_counts = query_exact_values(
        inputs[1],
        """SELECT community, grain, date_trunc(grain, make_timestamp(created_utc * 1000000))::DATE,
                  [count(*), count(DISTINCT author_fullname)]
           FROM raw_comments, unnest(['day', 'month', 'year']) AS grains(grain)
           WHERE author_fullname IS NOT NULL AND created_utc IS NOT NULL GROUP BY ALL""",
    )
    rows = collect_sorted_tuples(queries.approx_distinct_commenters(*inputs))
    assert {row[:3]: row[3] for row in rows} == {
        period: n_comments for period, (n_comments, _) in exact_counts.items()
    }
    assert all(
        row[4] == pytest.approx(exact_counts[row[:3]][1], rel=0.05, abs=2)
        for row in rows
    )


def assert_frequent_words(rows: list[tuple], exact_counts: dict) -> None:
    """Assert that all frequent words are reported, rare ones are not, and estimates are within tolerance.

    `exact_counts` maps (community, word) to (occurrences, total tokens in the community).
    """
    assert {key for key, (n, total) in exact_counts.items() if n >= 0.002 * total} <= {
        row[:2] for row in rows
    }
    for community, word, estimate, n_tokens in rows:
        n, total = exact_counts[community, word]
        assert (
            n_tokens == total
            and n >= 0.001 * total
            and abs(estimate - n) <= 0.0005 * total
        )


def test_approx_frequent_words_within_error_bounds(inputs):
    exact_counts = query_exact_values(
        inputs[1],
        """WITH texts AS (SELECT community, body AS text FROM {{ readable_comments }})
           SELECT community, word, [count(*), sum(count(*)) OVER (PARTITION BY community)]
           FROM (SELECT community, unnest(tokens) AS word FROM {{ tokenized_texts }})
           WHERE word NOT IN (SELECT word FROM stop_words) GROUP BY community, word""",
    )
    assert_frequent_words(
        collect_sorted_tuples(queries.approx_frequent_words(*inputs)), exact_counts
    )


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    rare_word_expr = "concat('x', translate(string(id), '0123456789', 'abcdefghij'))"
    body_expr = f"CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1250 = 1 THEN 'seldom' ELSE {rare_word_expr} END AS body"
    comments_df = spark.range(200_000).selectExpr(
        "id", "'main' AS community", body_expr
    )
    exact_counts = {
        ("main", "often"): (400, 200_000),
        ("main", "seldom"): (160, 200_000),
    }
    assert_frequent_words(
        collect_sorted_tuples(sketches.estimate_frequent_words(comments_df, [])),
        exact_counts,
    )
