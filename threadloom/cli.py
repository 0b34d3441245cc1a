"""Load a forum's posts and comments, model them, and report on them."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from threadloom.catalog import QUERIES, STREAM_JOBS
from threadloom.plans.dashboard import widgets
from threadloom.plans.ingest import loader, weekly
from threadloom.plans.ingest.publish import publish_stores
from threadloom.plans.models import views
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.build import MEASURE_COLUMNS, Build, build_from, run_model
from threadloom.plans.models.communities import CommunityModels
from threadloom.plans.models.incremental import update_models
from threadloom.session import build_session
from threadloom.sources.folder import DataFolder
from threadloom.sources.id_list import read_id_list
from threadloom.sources.records import RECORD_TYPES
from threadloom.storage.warehouse import Warehouse

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is load:
        if (args.start or args.end) and not args.community:
            parser.error("--start and --end need --community")
        if (args.community or args.id_list) and not args.refresh:
            parser.error("--community and --id-list need --refresh")
    return args.command(build_session(), args) or 0


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the stores; with --refresh, first load fetched threads into them."""
    warehouse, data = _seed_warehouse(spark, args)
    if args.community:
        loader.load_date_range(warehouse, data, args.community, args.start, args.end)
        publish_stores(warehouse)
    else:
        loader.run_loader(
            warehouse,
            data,
            args.refresh,
            read_id_list(spark, args.id_list) if args.id_list else None,
        )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every finished week of both fetch logs. A stopped backfill carries on when run again."""
    warehouse, data = _seed_warehouse(spark, args)
    today = datetime.now(UTC).date()
    for record in RECORD_TYPES:
        weekly.load_weeks(
            warehouse,
            record,
            data.fetches(record),
            before=today - timedelta(days=today.weekday()),
        )
        _show(
            weekly.get_ledger_table(warehouse, record)
            .read()
            .orderBy(desc("week_start"))
        )


def load_dumps(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the posts and comments of the JSON dumps into the stores."""
    warehouse, data = _seed_warehouse(spark, args)
    for record in RECORD_TYPES:
        loader.load_dump_lines(warehouse, record, data.table("archive_lines"))


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite both stores in id order, without the rows that loads have replaced."""
    for record in RECORD_TYPES:
        Warehouse(spark, args.warehouse).store(record).table.consolidate()


def build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Test the published tables and rebuild the models. Exits with 1 if a test fails."""
    stop_words = DataFolder(spark, args.data).stop_words
    return _report_outcome(
        build_from(Warehouse(spark, args.warehouse), views.PUBLISHED, stop_words)
    )


def build_communities(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the models of each community on its own, from the published tables."""
    warehouse = Warehouse(spark, args.warehouse)
    stop_words = DataFolder(spark, args.data).stop_words
    posts, comments = views.read_raw_tables(warehouse, views.PUBLISHED)
    bases = base_posts(posts, "community"), base_comments(comments)
    CommunityModels(warehouse).build(*bases, stop_words, args.community)


def update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Test the stores and bring all models up to date, tokenizing only what changed. Exits with 1 if a test fails."""
    stop_words = DataFolder(spark, args.data).stop_words
    return _report_outcome(
        update_models(Warehouse(spark, args.warehouse), stop_words, args.full)
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild only the named model tables, in the order given and without tests."""
    warehouse = Warehouse(spark, args.warehouse)
    stop_words = DataFolder(spark, args.data).stop_words
    for name in args.models:
        run_model(warehouse, name, stop_words)


def top(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the top posts of the built models: by upvotes, or the most interesting on a topic."""
    _show(
        widgets.get_top_posts(
            Warehouse(spark, args.warehouse), args.rows, args.topic, args.community
        ),
        args.rows,
    )


def words(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the hottest words of the built vocabulary."""
    _show(
        widgets.top_words(Warehouse(spark, args.warehouse), args.rows, args.community),
        args.rows,
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job from where it last stopped."""
    job = STREAM_JOBS[args.job](
        Warehouse(spark, args.warehouse), DataFolder(spark, args.data)
    )
    job.start(args.every).awaitTermination()


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show or export the current rows of any table in the warehouse."""
    _write_or_show(Warehouse(spark, args.warehouse).table(args.table).read(), args.out)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an SQL query on the built models, which it can name as tables, and show or write its result."""
    views.register_models(Warehouse(spark, args.warehouse))
    _write_or_show(spark.sql(args.query), args.out)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a data folder, and show or write its result."""
    _write_or_show(QUERIES[args.query](spark, args.data), args.out)


def _seed_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Warehouse, DataFolder]:
    data = DataFolder(spark, args.data)
    return loader.seed_stores(Warehouse(spark, args.warehouse), data), data


def _report_outcome(outcome: Build) -> int:
    _show(outcome.report())
    for name in outcome.failed_tests:
        print(f"test failed: {name}", file=sys.stderr)
    return 1 if outcome.failed_tests else 0


def _write_or_show(rows: DataFrame, out: str | None) -> None:
    if out:
        rows.write.parquet(out)
    else:
        _show(rows)


def _show(rows: DataFrame, n: int = 20) -> None:
    rows.show(n, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, data: bool = True, warehouse: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = inspect.getdoc(command)
        own = commands.add_parser(
            name,
            help=text,
            description=text,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        own.set_defaults(command=command)
        if data:
            own.add_argument("--data", required=True, help="the folder of input tables")
        if warehouse:
            own.add_argument(
                "--warehouse",
                required=True,
                help="the folder of stores, models and checkpoints",
            )
        return own

    loading = add(load)
    loading.add_argument(
        "--refresh",
        action="store_true",
        help="by default, the threads of the post_ids table",
    )
    wanted = loading.add_mutually_exclusive_group()
    wanted.add_argument(
        "--id-list", help="load the threads of this headerless file of post ids"
    )
    wanted.add_argument(
        "--community", help="load the threads that this community began in a date range"
    )
    loading.add_argument(
        "--start",
        type=date.fromisoformat,
        help="its first UTC day; 365 days ago by default",
    )
    loading.add_argument(
        "--end",
        type=date.fromisoformat,
        help="the UTC day after its last; today by default",
    )
    add(backfill)
    add(load_dumps)
    add(consolidate, data=False)
    add(build)
    add(build_communities).add_argument("--community", help="rebuild only this one")
    add(run).add_argument(
        "models",
        nargs="+",
        choices=MEASURE_COLUMNS,
        metavar="model",
        help=", ".join(MEASURE_COLUMNS),
    )
    add(update).add_argument(
        "--full",
        action="store_true",
        help="count all threads, as after a new stop list",
    )
    posts = add(top, data=False)
    posts.add_argument("--topic", help="a word of the vocabulary")
    for listing in (posts, add(words, data=False)):
        listing.add_argument("--rows", type=int, default=20, help="how many to show")
        listing.add_argument("--community", help="use this community's own models")
    streaming = add(stream)
    streaming.add_argument(
        "job",
        choices=STREAM_JOBS,
        metavar="job",
        help=_format_function_list(STREAM_JOBS),
    )
    streaming.add_argument(
        "--every", help='keep running and look for files this often, such as "1 minute"'
    )
    reporting = add(report, warehouse=False)
    reporting.add_argument(
        "query", choices=QUERIES, metavar="query", help=_format_function_list(QUERIES)
    )
    showing = add(show, data=False)
    showing.add_argument(
        "table", help="its folder within the warehouse, such as streams/hourly_activity"
    )
    querying = add(sql, data=False)
    querying.add_argument("query", help='such as "SELECT * FROM dim_words"')
    for delivering in (reporting, showing, querying):
        delivering.add_argument(
            "--out", help="a new folder to write all rows to, as Parquet"
        )
    return parser


def _format_function_list(functions: dict[str, Callable]) -> str:
    return "\n".join(
        f"{name}: {inspect.getdoc(function).splitlines()[0]}"
        for name, function in functions.items()
    )
