"""Fetch logs: raw records as returned by the forum API, before any cleaning.

Each row has a `fetch_id` (higher is more recent; rows that share one are duplicates), a `fetched_at`
timestamp, and the record's fields in the API's wider types, with the author as a struct.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    StructField,
    StructType,
    TimestampType,
)

from threadloom.sources.records import BIGINT, INT, SMALLINT, TEXT, RecordType


class ValidationRule(NamedTuple):
    """A store constraint and the SQL predicate that is true when a fetch violates it."""

    column: str
    kind: str
    is_broken: str


def build_fetch_schema(record_type: RecordType) -> StructType:
    """Build the read schema for a fetch log. Any other columns the API sends are ignored."""

    def to_source_field(field: StructField) -> StructField:
        if field.name == "author":
            return StructField("author", StructType([StructField("name", TEXT)]))
        if isinstance(field.dataType, DecimalType):
            return StructField(field.name, DoubleType())
        return (
            StructField(field.name, BIGINT)
            if field.dataType in (SMALLINT, INT)
            else field
        )

    metadata_fields = [
        StructField("fetch_id", BIGINT),
        StructField("fetched_at", TimestampType()),
    ]
    return StructType([*metadata_fields, *map(to_source_field, record_type.schema)])


def build_validation_rules(record_type: RecordType) -> list[ValidationRule]:
    """Build rules checking that required fields are non-null and numbers fit their target type after rounding."""
    not_null_rules = [
        ValidationRule(name, "not_null", f"{name} IS NULL")
        for name in record_type.required
    ]
    range_rules = [
        ValidationRule(
            name,
            "range",
            f"{name} IS NOT NULL AND try_cast({name} AS {dtype.simpleString()}) IS NULL",
        )
        for name, dtype in record_type.fields
        if dtype in (SMALLINT, INT) or isinstance(dtype, DecimalType)
    ]
    return not_null_rules + range_rules


def is_valid_fetch(record_type: RecordType) -> Column:
    """Return a predicate that is true when a fetch passes every validation rule."""
    return expr(
        " AND ".join(
            f"NOT ({rule.is_broken})" for rule in build_validation_rules(record_type)
        )
    )


def get_accepted_fetches(
    fetches_df: DataFrame, record_type: RecordType, *extra_cols: str
) -> DataFrame:
    """Return the valid fetches cast to the store schema, plus `fetch_id` and any `extra_cols`."""
    select_exprs = [
        (
            "author.name AS author"
            if f.name == "author"
            else f"try_cast({f.name} AS {f.dataType.simpleString()}) {f.name}"
        )
        for f in record_type.schema
    ]
    return fetches_df.filter(is_valid_fetch(record_type)).selectExpr(
        *select_exprs, "fetch_id", *extra_cols
    )


def get_rejected_fetches(fetches_df: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the raw invalid fetches, deduplicated by `fetch_id`, with a `reason` listing the violated rules."""
    violations_sql = ", ".join(
        f"IF({rule.is_broken}, '{rule.column}: {rule.kind}', NULL)"
        for rule in build_validation_rules(record_type)
    )
    select_exprs = [
        "struct(author.name) AS author" if name == "author" else name
        for name in build_fetch_schema(record_type).names
    ]
    rejected_df = fetches_df.filter(~is_valid_fetch(record_type)).selectExpr(
        *select_exprs, f"concat_ws('; ', {violations_sql}) AS reason"
    )
    return rejected_df.dropDuplicates(["fetch_id"])
