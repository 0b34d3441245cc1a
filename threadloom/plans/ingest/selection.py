"""Select the posts to load, either from a saved id list or by community and date range."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lit,
    month,
    sequence,
    when,
    year,
)

from threadloom.functions.dates import parse_strict_date, to_utc_date
from threadloom.operators.sizes import materialize_unless_small
from threadloom.sources.id_list import build_post_name

DEFAULT_RANGE_DAYS = 365


def get_listed_post_names(id_list: DataFrame) -> DataFrame:
    """Return the `name` of every post in an id list."""
    return id_list.select(build_post_name())


def build_load_request(
    spark: SparkSession,
    community: str,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Build a single load request with the schema of the requests table. `today` defaults to the current UTC date."""
    return spark.range(1).select(
        col("id").alias("request_id"),
        lit(today or datetime.now(UTC).date()).alias("requested_on"),
        lit(community).alias("community"),
        lit(start_date).cast("string").alias("start_date"),
        lit(end_date).cast("string").alias("end_date"),
    )


def resolve_request_ranges(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their `range_start` (inclusive) and `range_end` (exclusive).

    A blank end defaults to the request date, and a blank start to 365 days before the request date.
    Requests with no community, a date that isn't yyyy-MM-dd, or an empty range are dropped.
    """

    def resolve_bound(column: str, default: Column) -> Column:
        return when(coalesce(column, lit("")) == "", default).otherwise(
            parse_strict_date(col(column))
        )

    return requests.select(
        "request_id",
        "community",
        resolve_bound("start_date", date_sub("requested_on", DEFAULT_RANGE_DAYS)).alias(
            "range_start"
        ),
        resolve_bound("end_date", col("requested_on")).alias("range_end"),
    ).filter("community IS NOT NULL AND range_start < range_end")


def select_posts_in_ranges(requests: DataFrame, post_fetches: DataFrame) -> DataFrame:
    """Return the names of the fetched posts created in each request's community and date range.

    The range join is binned by community and month, so a post is compared only with requests that overlap its month.
    """

    def to_month_index(date_column: str) -> Column:
        return year(date_column) * 12 + month(date_column)

    ranges = resolve_request_ranges(requests).withColumn(
        "month_no",
        explode(sequence(to_month_index("range_start"), to_month_index("range_end"))),
    )
    posts = (
        post_fetches.filter("name IS NOT NULL AND created_utc IS NOT NULL")
        .select("community", "name", to_utc_date(col("created_utc")).alias("day"))
        .withColumn("month_no", to_month_index("day"))
    )
    return (
        posts.join(ranges, ["community", "month_no"])
        .filter("day >= range_start AND day < range_end")
        .select("request_id", "name", "range_start", "range_end")
        .distinct()
    )


def get_requested_post_names(requests: DataFrame, post_fetches: DataFrame) -> DataFrame:
    """Return the `name` of every post selected by any of the requests."""
    return materialize_unless_small(
        select_posts_in_ranges(requests, post_fetches).select("name")
    )
