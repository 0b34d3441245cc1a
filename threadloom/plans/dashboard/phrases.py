"""Detect collocations such as "data lake", which a unigram vocabulary cannot represent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from threadloom.functions.text import (
    POLL,
    StopWords,
    has_marker,
    is_readable_comment,
    tokens,
    remove_stop_words,
)
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_top_k
from threadloom.operators.sizes import materialize_unless_small, repartition_small_input
from threadloom.storage.scratch import materialize

TOP_PHRASES = 100
# Minimum bigram frequency, to exclude chance co-occurrences of rare words.
MIN_OCCURRENCES = 3


def find_top_collocations(
    comments: DataFrame,
    stop_words: StopWords,
    k: int = TOP_PHRASES,
    min_occurrences: int = MIN_OCCURRENCES,
) -> DataFrame:
    """Return the top `k` bigrams in readable comments, ranked by Dice coefficient.

    A bigram must occur at least `min_occurrences` times and contain no stop words.
    `cohesion` is the Dice coefficient: twice the bigram count divided by the sum of its unigram
    counts. Polls are excluded because their marker would otherwise rank first.
    """
    readable_comments = repartition_small_input(
        comments.filter(is_readable_comment() & ~has_marker("body", [POLL])).select(
            "id", "body"
        ),
        "id",
    )
    # A comment's last token has a null `next_word`, so unigram counts can be derived from bigram counts.
    bigrams = (
        readable_comments.select(tokens("body").alias("words"))
        .selectExpr("words", "posexplode_outer(words) AS (place, word)")
        .selectExpr("word", "get(words, place + 1) AS next_word")
    )
    bigram_counts = materialize(
        remove_stop_words(bigrams, stop_words).groupBy("word", "next_word").count()
    )
    unigram_counts = materialize_unless_small(
        bigram_counts.groupBy("word").agg(expr("sum(count) AS n_first"))
    )
    with_first_count = lookup_join(
        bigram_counts.filter(f"count >= {min_occurrences}"),
        unigram_counts,
        "word",
        reused=True,
    )
    phrases = lookup_join(
        with_first_count, unigram_counts.toDF("next_word", "n_second"), "next_word"
    ).selectExpr(
        "concat(word, ' ', next_word) AS phrase",
        "count AS n_occurrences",
        "2 * count / (n_first + n_second) cohesion",
    )
    return get_top_k(phrases, [desc("cohesion"), "phrase"], k).select(
        "rank_no", *phrases.columns
    )
