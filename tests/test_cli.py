"""End-to-end CLI tests, from loading an empty warehouse to querying the dashboard rankings."""

from __future__ import annotations

import re

import pytest

from tests.support import (
    assert_matches_sql,
    make_comment,
    connect_duckdb,
    create_comments_df,
)
from threadloom.cli import main
from threadloom.plain_sql import render_sql
from threadloom.plans.models.descriptions import SCORES, TFIDF, VOCABULARY
from threadloom.sources.records import COMMENTS, SUBMISSIONS


def test_refresh_and_build(warehouse, sample_dir):
    path_args = ["--data", sample_dir, "--warehouse", warehouse.root]
    assert main(["load", "--refresh", *path_args]) == main(["build", *path_args]) == 0
    assert_matches_sql(
        warehouse.model(VOCABULARY).read(),
        render_sql("refresh_to_vocabulary"),
        sample_dir,
    )


def test_rankings_from_built_models_match_reference_sql(warehouse, odd_dir, capsys):
    def get_cli_ranking(*command: str) -> list[str]:
        capsys.readouterr()
        main([*command, "--warehouse", warehouse.root, "--rows", "5"])
        return re.findall(r"^\| *\d+\| *(\w+)\|", capsys.readouterr().out, re.MULTILINE)

    def get_expected_ranking(
        column: str, query_name: str, condition: str = "true"
    ) -> list[str]:
        sql = f"SELECT {column} FROM ({render_sql(query_name)}) WHERE {condition} ORDER BY rank_no LIMIT 5"
        return [value for (value,) in connect_duckdb(odd_dir).sql(sql).fetchall()]

    for command in ("load", "build"):
        assert main([command, "--data", odd_dir, "--warehouse", warehouse.root]) == 0
    assert get_cli_ranking("top") == get_expected_ranking("id", "top_submissions")
    assert get_cli_ranking("top", "--topic", "Spark") == get_expected_ranking(
        "submission_id", "topic_top_submissions", "topic = 'spark'"
    )
    assert get_cli_ranking("words") == get_expected_ranking("word", "top_words")
    assert (
        main(
            [
                "build-communities",
                "--community",
                "main",
                "--data",
                odd_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    community_ranking = get_expected_ranking(
        "submission_id",
        "community_topic_search",
        "community = 'main' AND topic = 'spark'",
    )
    assert (
        get_cli_ranking("top", "--topic", "spark", "--community", "main")
        == community_ranking
        != []
    )


def test_individual_models_can_be_run_and_queried_by_name(
    spark, warehouse, odd_dir, tmp_path
):
    path_args = ["--data", odd_dir, "--warehouse", warehouse.root]
    assert (
        main(["load", *path_args])
        == main(["run", SCORES, TFIDF, VOCABULARY, *path_args])
        == 0
    )
    main(
        [
            "sql",
            "SELECT * FROM dim_words",
            "--warehouse",
            warehouse.root,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), render_sql("dim_words"), odd_dir
    )


def test_id_list_file_filters_refreshed_threads(warehouse, odd_dir, tmp_path):
    id_list_path = tmp_path / "ids.csv"
    id_list_path.write_text("0012\n")
    main(
        [
            "load",
            "--refresh",
            "--id-list",
            str(id_list_path),
            "--data",
            odd_dir,
            "--warehouse",
            warehouse.root,
        ]
    )
    loaded_df = (
        warehouse.store(SUBMISSIONS).read("fetch_id").filter("fetch_id IS NOT NULL")
    )
    assert [row.id for row in loaded_df.collect()] == ["0012"]


def test_failed_data_test_fails_build_and_update(spark, warehouse, tmp_path, capsys):
    warehouse.store(COMMENTS).create(
        create_comments_df(spark, make_comment("c", "unknown"))
    )
    path_args = ["--data", str(tmp_path), "--warehouse", warehouse.root]
    assert [main([command, *path_args]) for command in ("load", "build", "update")] == [
        0,
        1,
        1,
    ]
    assert not warehouse.model(TFIDF).exists()
    assert "comments_submission_exists" in capsys.readouterr().err


def test_stream_output_table_can_be_exported(spark, warehouse, odd_dir, tmp_path):
    main(
        ["stream", "hourly_activity", "--data", odd_dir, "--warehouse", warehouse.root]
    )
    main(
        [
            "show",
            "streams/hourly_activity",
            "--warehouse",
            warehouse.root,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        render_sql("stream_hourly_activity"),
        odd_dir,
    )


def test_missing_data_dir_raises_without_creating_stores(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(
            ["load", "--data", str(tmp_path / "missing"), "--warehouse", warehouse.root]
        )
    assert not warehouse.store(SUBMISSIONS).table.exists()


def test_report_writes_all_rows(spark, sample_dir, tmp_path):
    main(
        [
            "report",
            "daily_activity",
            "--data",
            sample_dir,
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")),
        render_sql("daily_activity"),
        sample_dir,
    )


@pytest.mark.parametrize(
    "options",
    [
        ["--community", "main"],
        ["--refresh", "--end", "2023-01-01"],
        ["--refresh", "--community", "a", "--end", "x"],
    ],
)
def test_load_rejects_invalid_options(options):
    with pytest.raises(SystemExit, match="2"):
        main(["load", "--data", "in", "--warehouse", "out", *options])
