"""Strict JSON parsing using Spark's VARIANT type.

`from_json` silently coerces numbers to strings and invalid values to null. VARIANT preserves each
value's JSON type, so a type mismatch can be distinguished from a missing value. The helpers return
SQL strings, which keeps plan construction fast for dozens of fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)


def with_json_fields(df: DataFrame, json_col: str) -> DataFrame:
    """Add a `fields` map of top-level keys and values, null unless `json_col` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the string is parsed
    as the first element of a two-element array, with its own hash as a sentinel. The sentinel is
    only parsed as the second element if nothing follows the object.
    """
    pair = f"try_cast(try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']')) AS array<variant>)"
    is_valid = (
        f"size(_pair) = 2 AND try_cast(get(_pair, 1) AS bigint) = xxhash64({json_col})"
    )
    fields = f"IF({is_valid}, try_cast(get(_pair, 0) AS map<string, variant>), NULL)"
    return df.selectExpr("*", f"{pair} AS _pair").selectExpr(
        *df.columns, f"{fields} AS fields"
    )


def json_type(value: str) -> str:
    """Return SQL for the type of a variant: STRING, BOOLEAN, BIGINT, DOUBLE, DECIMAL(..), ARRAY<..>, etc."""
    return f"schema_of_variant({value})"


def is_blank(value: str, value_type: str) -> str:
    """Return SQL that checks whether a variant is missing, null, [] or {}. An empty string is not blank."""
    is_empty_array = f"{value_type} = 'ARRAY<VOID>' AND cast({value} AS string) = '[]'"
    return f"({value} IS NULL OR {value_type} IN ('VOID', 'OBJECT<>') OR ({is_empty_array}))"


def extract_number_text(json_col: str, key: str) -> str:
    """Return SQL that extracts the raw numeric literal at a top-level `key` by first quoting all numbers."""
    string_or_number = r""" r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*)' """
    return f"""get_json_object(regexp_replace({json_col}, {string_or_number}, '"$1$2"'), '$.{key}')"""


def cast_variant(
    value: str, value_type: str, target_type: DataType, number_text: str
) -> str:
    """Return SQL that casts a variant to `target_type`, yielding null on a JSON type mismatch or overflow.

    Integer types accept whole numbers in any notation (12, 12.0, 1.2e1); decimals round half up.
    A double may have lost precision, so it is cast to an integer from its raw literal, `number_text`.
    """
    if isinstance(target_type, StringType):
        is_compatible = f"{value_type} = 'STRING'"
    elif isinstance(target_type, BooleanType):
        is_compatible = f"{value_type} = 'BOOLEAN'"
    elif isinstance(target_type, IntegralType):
        exact = f"IF({value_type} = 'DOUBLE', {_parse_whole_number(number_text)}, try_cast({value} AS decimal(38, 0)))"
        is_compatible = (
            f"{value_type} IN ('BIGINT', 'DOUBLE') OR {value_type} LIKE 'DECIMAL(%,0)'"
        )
        value = exact
    elif isinstance(target_type, FractionalType):
        is_compatible = (
            f"{value_type} IN ('BIGINT', 'DOUBLE') OR {value_type} LIKE 'DECIMAL%'"
        )
    else:
        raise TypeError(f"no JSON rule for {target_type.simpleString()}")
    return (
        f"IF({is_compatible}, try_cast({value} AS {target_type.simpleString()}), NULL)"
    )


def _parse_whole_number(number_text: str) -> str:
    """Return SQL that parses a numeric literal as a decimal, yielding null if it is too large or not a whole number."""

    def significant_digits(number: str) -> str:
        return f"btrim(regexp_replace({number}, '[eE].*|[-.]', ''), '0')"

    rounded = "try_cast(number AS decimal(38, 0))"
    whole_number = f"""CASE WHEN {significant_digits('number')} = '' THEN 0
                     WHEN abs(double(number)) NOT BETWEEN 1 AND 1e20 THEN NULL
                     WHEN {significant_digits('number')} = {significant_digits(f'string({rounded})')} THEN {rounded} END"""
    return f"transform(array({number_text}), number -> {whole_number})[0]"
