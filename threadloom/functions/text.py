"""Forum text processing: detection of unusable content, tokenization and stop word removal."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Markers that identify deleted or removed content, polls and bot posts.
DELETED = "[deleted]"
REMOVED = "[removed]"
POLL = "[view poll]"
BOT = "*i am a bot"

DELETION_MARKERS = (DELETED, REMOVED)
POST_MARKERS = (DELETED, REMOVED, POLL)
COMMENT_MARKERS = (DELETED, REMOVED, BOT)

# Patterns for markup tags and for tokens in lowercased text.
TAG_PATTERN = "<[^>]+>"
TOKEN_PATTERN = "[a-z]{2,}"

# Used when no custom stop word table is provided: English function words, fragments of URLs
# and bot commands, and words that appear in every thread of a data engineering forum.
DEFAULT_STOP_WORDS = tuple("""
    the of to in for ve is on it at or don png http https reddit redd that by with this be www are
    as i you from a com an about was edu who what where when why how which en & * and remindme
    message remindmebot please de we engineering they table engineer more my good company me your
    their our get re not really thanks do like use one much no run had engineers ll so could data
    just files file will
    """.split())

StopWords = DataFrame | Collection[str]


def has_marker(text: str, markers: Sequence[str]) -> Column:
    """Check whether the column contains any of the markers, ignoring case. Returns null for null input.

    Markers start with a symbol that most texts lack, so a cheap substring check short-circuits the regex.
    """
    column = col(text)
    first_chars = sorted({marker[0] for marker in markers})
    matches = column.rlike("(?i)" + "|".join(re.escape(marker) for marker in markers))
    if any(char.isalpha() for char in first_chars):
        return matches
    return reduce(or_, (column.contains(char) for char in first_chars)) & matches


def is_readable_comment(body_col: str = "body") -> Column:
    """Check that a comment body is not null, deleted, removed or written by a bot."""
    return col(body_col).isNotNull() & ~has_marker(body_col, COMMENT_MARKERS)


def tokens(text: str) -> Column:
    """Tokenize the column: strip markup tags, lowercase, and extract runs of two or more letters a-z."""
    column = col(text)
    without_tags = when(
        column.contains("<"), regexp_replace(column, TAG_PATTERN, "")
    ).otherwise(column)
    return regexp_extract_all(lower(without_tags), lit(TOKEN_PATTERN), 0)


def remove_stop_words(
    df: DataFrame, stop_words: StopWords = DEFAULT_STOP_WORDS
) -> DataFrame:
    """Drop rows whose `word` token is in `stop_words`, a collection or a DataFrame with a `word` column.

    Rows with a null `word` are kept.
    """
    if isinstance(stop_words, DataFrame):
        return df.join(stop_words.select("word"), "word", "left_anti")
    # Only stop words that match TOKEN_PATTERN can equal a token, and those need no SQL escaping.
    in_list = ", ".join(
        f"'{word}'" for word in stop_words if re.fullmatch(TOKEN_PATTERN, word)
    )
    return df.filter(f"word IS NULL OR word NOT IN ({in_list})") if in_list else df
