"""Archive dumps: JSON Lines files produced by various third-party tools over many years.

Each row has a `line_id` (higher is more recent), `record_type`, `community` and `payload`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadloom.functions.json_values import (
    is_blank,
    json_type,
    extract_number_text,
    cast_variant,
    with_json_fields,
)
from threadloom.sources.records import RecordType

ARCHIVE_SCHEMA = "line_id bigint, record_type string, community string, payload string"


def parse_and_validate_lines(lines_df: DataFrame, record_type: RecordType) -> DataFrame:
    """Parse the lines of one record type and validate them against its schema.

    Returns `line_id`, `payload`, the store columns, a `verdict` and the `bad_fields` that caused it.
    The verdict is the first match among not_object, missing_required, bad_value and ok. Missing
    keys, null, [] and {} are all treated as null, an author object is flattened to its name, and
    undeclared keys are dropped.

    Materialize the result before filtering it: predicate pushdown would otherwise duplicate the
    parsing expressions many times.
    """
    passthrough_cols = ["line_id", "community", "payload"]
    field_names = record_type.field_names

    def build_field_expr(name: str) -> str:
        value = f"try_element_at(fields, '{name}')"
        if name == "author":
            return f"IF({json_type(value)} LIKE 'OBJECT%', try_variant_get({value}, '$.name'), {value})"
        return value

    def build_failed_fields_expr(conditions: Iterable[tuple[str, str]]) -> str:
        return f"array_compact(array({', '.join(f'IF({condition}, {name!r}, NULL)' for name, condition in sorted(conditions))}))"

    parsed_df = with_json_fields(
        lines_df.filter(col("record_type") == record_type.dump_name).select(
            *passthrough_cols
        ),
        "payload",
    )
    typed_df = (
        parsed_df.selectExpr(
            *passthrough_cols,
            "fields IS NOT NULL AS is_object",
            *(f"{build_field_expr(n)} AS json_{n}" for n in field_names),
        )
        .selectExpr(
            "*", *(f"{json_type(f'json_{n}')} AS kind_{n}" for n in field_names)
        )
        .selectExpr(
            *passthrough_cols,
            "is_object",
            *(
                f"{cast_variant(f'json_{n}', f'kind_{n}', dtype, extract_number_text('payload', n))} {n}"
                for n, dtype in record_type.fields
            ),
            *(
                f"{is_blank(f'json_{n}', f'kind_{n}')} AS blank_{n}"
                for n in field_names
            ),
        )
    )
    missing_expr = build_failed_fields_expr(
        (name, f"blank_{name}") for name in record_type.required
    )
    invalid_expr = build_failed_fields_expr(
        (name, f"{name} IS NULL AND NOT blank_{name}") for name in field_names
    )
    return typed_df.selectExpr(
        "*", f"{missing_expr} AS missing", f"{invalid_expr} AS unfit"
    ).selectExpr(
        "line_id",
        "payload",
        *record_type.columns,
        """CASE WHEN NOT is_object THEN 'not_object'
                WHEN size(missing) > 0 THEN 'missing_required'
                WHEN size(unfit) > 0 THEN 'bad_value'
                ELSE 'ok' END AS verdict""",
        "CASE WHEN NOT is_object THEN array() WHEN size(missing) > 0 THEN missing ELSE unfit END AS bad_fields",
    )


def get_accepted_lines(validated_df: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the lines that passed validation, with the store columns and `line_id`."""
    return validated_df.filter("verdict = 'ok'").select(*record_type.columns, "line_id")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the invalid lines, deduplicated by `line_id`, with their raw payload and a `reason`."""
    reason_expr = (
        "concat_ws(': ', verdict, nullif(array_join(bad_fields, ', '), '')) AS reason"
    )
    rejected_df = validated_df.filter("verdict != 'ok'").selectExpr(
        "line_id", "community", "payload", reason_expr
    )
    return rejected_df.dropDuplicates(["line_id"])
