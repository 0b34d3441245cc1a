"""Detect the licences declared in a text by sentence matching (German, Manabe and Inoue, 2010).

Legal sentences are normalised and mapped to the identifiers of known licence sentences. Ordered
rules are then matched against the identifier sequence. Unlike a keyword search, this distinguishes
grants from mentions, and separates licences that share most of their wording.

Uses only built-in, row-level column expressions, so there are no Python UDFs and matching needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from threadloom.llm.license_rules import (
    CATEGORIES,
    CONJUNCTION_PATTERN,
    NEGATION_PATTERN,
    NORMALISATION_RULES,
    LEGAL_KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LICENSED_UNDER_PATTERN,
    Rule,
)
from threadloom.operators.sizes import repartition_small_input

UNKNOWN = "unknown"

# Licence texts are hard-wrapped, so a newline ends a sentence only after a colon, or before a blank line or a new notice.
SENTENCE_END_PATTERN = (
    r"[.!?](?<!\bv\.)(?<!\bver\.)[\"')]*\s|:[ \t\r]*+\n"
    r"|\n(?=[ \t\r*#/;-]*+(?:\n|spdx|copyright (?:\(c\)|©|[0-9])|©|all rights|licen[sc]e:|cc[ -]by))"
    r"|(?<!\bis|\bare|\bnot)\n(?=[ \t*#/;-]*+(?:licensed|released) under)"
)


def scan_licenses(
    documents: DataFrame,
    sentence_patterns: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan each document's full text for licences, returning one row per input row.

    doc_id        unchanged from the input
    licenses      the distinct licences found, in order of appearance, mostly as SPDX identifiers
    license       the most restrictive licence (the first on a tie), or null if none was found
    category      that licence's category; otherwise `unknown` if there is legal text beyond a copyright line, or `none`
    sentence_ids  the identifier of each legal sentence, or `unknown`

    A sentence that grants several licences joined by "and" or "or" is split into one sentence per licence.
    Null or empty text has no licence. Ids may be null or duplicated, and other columns are ignored.
    """
    lowercased = repartition_small_input(documents.select("doc_id", "text")).select(
        "doc_id", lower("text").alias("text")
    )
    legal_sentences = when(
        _has_legal_keyword(col("text")),
        F.filter(split("text", SENTENCE_END_PATTERN), _has_legal_keyword),
    ).otherwise(array())
    severities = {rule.license: CATEGORIES.index(rule.category) for rule in rules}
    severity_map = map_from_arrays(
        lit(list(severities)), lit(list(severities.values()))
    )
    ranked_licenses = transform(
        "licenses",
        lambda name, i: struct(
            severity_map[name].alias("severity"), i, name.alias("name")
        ),
    )
    fallback_category = when(
        size(array_remove("sentence_ids", "copyright")) > 0, UNKNOWN
    ).otherwise("none")
    return (
        lowercased.select(
            "doc_id",
            flatten(
                transform(
                    transform(legal_sentences, _normalise_sentence), _split_clauses
                )
            ).alias("sentences"),
        )
        .select(
            "doc_id",
            transform(
                "sentences",
                lambda sentence: _classify_sentence(sentence, sentence_patterns),
            ).alias("sentence_ids"),
        )
        .withColumn("licenses", _apply_license_rules(col("sentence_ids"), rules))
        .withColumn("strictest", array_min(ranked_licenses))
        .select(
            "doc_id",
            "licenses",
            col("strictest.name").alias("license"),
            coalesce(
                get(lit(list(CATEGORIES)), "strictest.severity"), fallback_category
            ).alias("category"),
            "sentence_ids",
        )
    )


def _has_legal_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in LEGAL_KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    symbol_rules = [
        ("©", " copyright "),
        (r"(?<=[0-9])\+", " or later "),
        (r"[^a-z0-9.]+|(?<![0-9])\.|\.(?![0-9])", " "),
    ]
    for pattern, replacement in (
        *symbol_rules,
        ("  +", " "),
        *NORMALISATION_RULES,
        ("  +", " "),
    ):
        sentence = regexp_replace(sentence, pattern, replacement)
    return trim(sentence)


def _split_clauses(sentence: Column) -> Column:
    clauses = split(
        regexp_replace(sentence, CONJUNCTION_PATTERN, "\nlicensed under "), "\n"
    )
    return when(
        sentence.rlike(LICENSED_UNDER_PATTERN) & ~sentence.rlike(NEGATION_PATTERN),
        clauses,
    ).otherwise(array(sentence))


def _classify_sentence(
    sentence: Column, sentence_patterns: Sequence[tuple[str, str]]
) -> Column:
    matches = (
        when(sentence.rlike(rf"\b(?:{pattern})\b"), sentence_id)
        for sentence_id, pattern in sentence_patterns
    )
    return coalesce(*matches, lit(UNKNOWN))


def _apply_license_rules(sentence_ids: Column, rules: Sequence[Rule]) -> Column:
    """Apply the rules in order, replacing matched `<identifier>` sequences with `[licence]`, and return the distinct licences."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule in rules:
        sequence = regexp_replace(sequence, rule.sentences, f"[{rule.license}]")
    licenses = array_distinct(regexp_extract_all(sequence, lit(r"\[([^\]]+)\]")))
    return when(size(sentence_ids) > 0, licenses).otherwise(array())
