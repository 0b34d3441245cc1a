"""Store schemas for the forum's two record types: submissions and comments."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

# Prefix the forum adds to a post id to form a name that is unique across record types.
POST_PREFIX = "t3_"

TEXT, FLAG = StringType(), BooleanType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()


class MissingColumnsError(Exception):
    """Raised when a source is missing declared columns."""


@dataclass(frozen=True)
class RecordType:
    name: str
    dump_name: str
    text_column: str
    required: tuple[str, ...]
    fields: tuple[tuple[str, DataType], ...]

    @property
    def schema(self) -> StructType:
        """The store schema: the forum's fields followed by the record's `community`."""
        return StructType(
            [StructField(*field) for field in (*self.fields, ("community", TEXT))]
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def field_names(self) -> list[str]:
        return [name for name, _ in self.fields]


SUBMISSIONS = RecordType(
    name="submissions",
    dump_name="submission",
    text_column="selftext",
    required=("id", "name"),
    fields=(
        ("id", TEXT),
        ("name", TEXT),
        ("archived", FLAG),
        ("author", TEXT),
        ("author_fullname", TEXT),
        ("author_flair_text", TEXT),
        ("created", BIGINT),
        ("created_utc", BIGINT),
        ("domain", TEXT),
        ("is_self", FLAG),
        ("link_flair_text", TEXT),
        ("link_flair_type", TEXT),
        ("num_comments", SMALLINT),
        ("num_crossposts", SMALLINT),
        ("permalink", TEXT),
        ("score", SMALLINT),
        ("ups", SMALLINT),
        ("upvote_ratio", DecimalType(3, 2)),
        ("selftext", TEXT),
        ("subreddit_subscribers", INT),
        ("title", TEXT),
        ("url", TEXT),
    ),
)

COMMENTS = RecordType(
    name="comments",
    dump_name="comment",
    text_column="body",
    required=("id", "name", "link_id", "parent_id"),
    fields=(
        ("id", TEXT),
        ("name", TEXT),
        ("archived", FLAG),
        ("author", TEXT),
        ("author_fullname", TEXT),
        ("author_flair_text", TEXT),
        ("body", TEXT),
        ("created", BIGINT),
        ("created_utc", BIGINT),
        ("distinguished", TEXT),
        ("is_submitter", FLAG),
        ("link_id", TEXT),
        ("parent_id", TEXT),
        ("permalink", TEXT),
        ("score", SMALLINT),
        ("ups", SMALLINT),
    ),
)

RECORD_TYPES = (SUBMISSIONS, COMMENTS)


def require_columns(
    df: DataFrame, expected_cols: Iterable[str], source_name: str
) -> DataFrame:
    """Return `df` unchanged, or raise if any expected column is missing, even one that no job reads."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in expected_cols if name not in actual_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source_name} lacks the declared columns {', '.join(missing_cols)}"
        )
    return df
