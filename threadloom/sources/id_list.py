"""Read and write the list of posts to load: a headerless CSV file with one unprefixed post id per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from threadloom.sources.records import POST_PREFIX

# Spark's CSV reader parses empty strings as null unless `nullValue` is set to something else.
NULL_SENTINEL = "\u0000"


def read_id_list(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read `post_id` values as strings, so ids like 0012 and 1e5 are preserved. Duplicates are kept.

    Set `multiline` if quoted values may span lines; each file is then read by a single task.
    """
    post_ids_df = spark.read.csv(
        path,
        schema="post_id string",
        nullValue=NULL_SENTINEL,
        multiLine=multiline,
        escape='"',
    )
    return post_ids_df.filter("post_id IS NOT NULL")


def write_id_list(post_ids_df: DataFrame, path: str) -> None:
    """Write the non-null `post_id` values verbatim as CSV to a new folder."""
    post_ids_df.select("post_id").filter("post_id IS NOT NULL").write.csv(
        path,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def build_post_name() -> Column:
    """Build the forum's `name` for a post by prepending the post prefix to `post_id`."""
    return concat(lit(POST_PREFIX), "post_id").alias("name")
