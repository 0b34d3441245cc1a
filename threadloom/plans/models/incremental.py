"""Incremental model updates that avoid re-tokenizing the whole forum after every load.

A thread's word counts are additive over its texts. So are its counts of text posts, readable comments
and texts with a marker, which determine whether it qualifies as a document. These counts are persisted
alongside the TF-IDF table, together with the bag of words that each record contributed. An update
subtracts the old bags of the changed records and adds their new ones, so it reads no other text, even
from the same threads.

An update also writes only a delta (`TALLIES`): the counts of recently changed threads. The delta overrides
the base counts of all threads (`SETTLED`), and is compacted into them once it reaches `REWRITE_SHARE` of
their size. Its label records the corresponding versions of the stores, the bags and the base counts.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    nullif,
    split,
    when,
)

from threadloom.functions import text
from threadloom.functions.text import DEFAULT_STOP_WORDS, StopWords
from threadloom.operators.joins import lookup_join
from threadloom.operators.sizes import (
    NARROW_WRITE_OPTIONS,
    in_portions,
    materialize_unless_small,
    repartition_small_input,
)
from threadloom.operators.skew import (
    transform_with_skew_split,
    find_hot_keys,
    select_hot_keys,
    estimate_key_frequencies,
)
from threadloom.operators.tfidf import SHORT_DOCUMENT_THRESHOLD, compute_tfidf, with_tf
from threadloom.plans.models.base import base_comments, base_posts
from threadloom.plans.models.build import Build, build_from, write_tfidf
from threadloom.plans.models.descriptions import TFIDF
from threadloom.plans.models.threads import THREAD_KEY, is_text_post
from threadloom.plans.models.views import STORES
from threadloom.sources.records import COMMENTS, SUBMISSIONS
from threadloom.storage.scratch import materialize, scratch_scope
from threadloom.storage.tables import REWRITE_SHARE
from threadloom.storage.warehouse import Warehouse

TALLIES = "thread_tallies"
SETTLED = "settled_tallies"
BAGS = "models/record_words"
# Counts whose label doesn't match were saved in an older layout and are rebuilt from scratch.
VERSION_LABEL_PATTERN = re.compile(r"posts(\d+)-comments(\d+)-bags(\d+)-settled(\d+)")

# Sentinel words used to count records. They cannot collide with real tokens.
POST, COMMENT, MARKED = "#post", "#comment", "#marked"


def update_models(
    warehouse: Warehouse, stop_words: StopWords = DEFAULT_STOP_WORDS, full: bool = False
) -> Build:
    """Run a build from the stores, with all tests and tables, using `update_tfidf` for the TF-IDF step."""
    return build_from(
        warehouse,
        STORES,
        stop_words,
        partial(update_tfidf, warehouse, stop_words, full),
    )


def update_tfidf(
    warehouse: Warehouse, stop_words: StopWords = DEFAULT_STOP_WORDS, full: bool = False
) -> DataFrame:
    """Incrementally update the TF-IDF table from the stores and return it.

    Only records changed since the last update are tokenized; all weights are then recomputed from
    the counts. The first update processes all texts, as does a `full` refresh, which also applies new
    `stop_words` immediately. If an update fails midway, the next one completes it.
    """
    posts = warehouse.store(SUBMISSIONS)
    comments = warehouse.store(COMMENTS)
    source_label = f"posts{posts.version()}-comments{comments.version()}"
    tfidf_table, delta_table, base_table = map(
        warehouse.model, (TFIDF, TALLIES, SETTLED)
    )
    if tfidf_table.label() == source_label and not full:
        return tfidf_table.read()
    bags_table = warehouse.table(BAGS, key=["record", "kind"])
    with scratch_scope():
        last_versions = (
            None if full else VERSION_LABEL_PATTERN.fullmatch(delta_table.label() or "")
        )
        changed_posts = last_versions and posts.table.upserted_since(
            int(last_versions[1])
        )
        changed_comments = last_versions and comments.table.upserted_since(
            int(last_versions[2])
        )
        if changed_posts is None or changed_comments is None:
            all_bags = bags_table.replace(
                _build_word_bags(posts.read(), comments.read()), in_key_ranges=True
            )
            base = base_table.replace(
                _aggregate_bags(
                    _with_multiplicity(all_bags, 1),
                    find_hot_keys(all_bags, [THREAD_KEY]),
                ),
                options=NARROW_WRITE_OPTIONS,
            )
            base_version, delta = base_table.latest().number, base.limit(0)
        else:
            base_version, delta = int(last_versions[4]), delta_table.read()
            base = base_table.read(as_of=base_version)
            if not delta.isEmpty() and delta.count() >= REWRITE_SHARE * base.count():
                base = base_table.replace(
                    _merge_counts(base, delta), options=NARROW_WRITE_OPTIONS
                )
                base_version, delta = base_table.latest().number, base.limit(0)
            new_bags = materialize(_build_word_bags(changed_posts, changed_comments))
            old_bags = bags_table.read(
                as_of=int(last_versions[3]), matching=new_bags.select(bags_table.key)
            )
            delta = _apply_count_changes(
                base,
                delta,
                _with_multiplicity(materialize(old_bags), -1).union(
                    _with_multiplicity(new_bags, 1)
                ),
            )
            bags_table.upsert(new_bags)
        version_label = (
            f"{source_label}-bags{bags_table.latest().number}-settled{base_version}"
        )
        counts = _merge_counts(
            base,
            delta_table.replace(delta, version_label, options=NARROW_WRITE_OPTIONS),
        )
        return write_tfidf(
            warehouse,
            compute_tfidf(_to_word_counts(counts, stop_words), THREAD_KEY),
            source_label,
        )


def _build_word_bags(raw_posts: DataFrame, raw_comments: DataFrame) -> DataFrame:
    """Build each record's bag of `words`: its tokens, its `kind` and any marker sentinel; null if it is excluded.

    The words are space-delimited, since one string is far cheaper to write and shuffle than an array.
    """

    def build_bags(
        df: DataFrame, kind: str, is_included: Column, *text_columns: str
    ) -> DataFrame:
        tokenized = repartition_small_input(df).withColumn(
            "tokens", when(is_included, concat(*map(text.tokens, text_columns)))
        )
        marker = coalesce(
            *(
                when(text.has_marker(name, text.POST_MARKERS), MARKED)
                for name in text_columns
            )
        )
        words = when(
            col("tokens").isNotNull(), concat_ws(" ", "tokens", lit(kind), marker)
        ).alias("words")
        n_tokens = array_size("tokens").alias("n_tokens")
        return tokenized.select(
            "record", lit(kind).alias("kind"), THREAD_KEY, n_tokens, words
        )

    posts = base_posts(
        raw_posts.withColumn("record", col("id")), "record"
    ).withColumnRenamed("id", THREAD_KEY)
    comments = base_comments(raw_comments.withColumn("record", col("id")), "record")
    post_bags = build_bags(posts, POST, is_text_post(), "title", "selftext")
    return post_bags.union(
        build_bags(comments, COMMENT, text.is_readable_comment(), "body")
    )


def _with_multiplicity(bags: DataFrame, multiplicity: int) -> DataFrame:
    """Drop null bags and add `multiplicity` as the `times` column (1 adds a bag, -1 subtracts it)."""
    return bags.filter("words IS NOT NULL").selectExpr(
        THREAD_KEY, "kind", "n_tokens", "words", f"{multiplicity}L AS times"
    )


def _counts_to_bags(counts: DataFrame) -> DataFrame:
    """Convert each count row to a single-word bag whose multiplicity is the word's occurrence count."""
    is_token = ~col("word").isin(POST, COMMENT, MARKED)
    columns = when(~is_token, col("word")), is_token.cast("int"), "word", "occurrences"
    return counts.select(THREAD_KEY, *columns).toDF(
        THREAD_KEY, "kind", "n_tokens", "words", "times"
    )


def _aggregate_bags(bags: DataFrame, hot_keys: DataFrame | None) -> DataFrame:
    """Aggregate the bags of complete threads into `occurrences` per word, with `words_in_doc` and `is_document`.

    Non-skewed threads are co-located by a single shuffle of whole bags. Threads in `hot_keys` are
    pre-aggregated in their existing partitions.
    """

    def build_thread_stats(sum_fn: Callable[[Column], Column]) -> list[Column]:
        conditions = (
            col("kind") == POST,
            col("kind") == COMMENT,
            col("words").endswith(MARKED),
        )
        n_posts, n_comments, n_marked = (
            sum_fn(when(condition, col("times")).otherwise(0))
            for condition in conditions
        )
        is_document = (n_posts > 0) & (n_comments > 0) & (n_marked == 0)
        return [
            sum_fn(expr("n_tokens * times")).alias("words_in_doc"),
            is_document.alias("is_document"),
        ]

    def count_occurrences(bags_with_stats: DataFrame) -> DataFrame:
        words = bags_with_stats.withColumn("word", explode(split("words", " ")))
        counts = words.groupBy(THREAD_KEY, "words_in_doc", "is_document", "word").agg(
            expr("sum(times) AS occurrences")
        )
        return counts.filter("occurrences != 0")

    def aggregate_non_skewed(df: DataFrame) -> DataFrame:
        thread_stats = build_thread_stats(
            lambda column: F.sum(column).over(Window.partitionBy(THREAD_KEY))
        )
        return count_occurrences(in_portions(df, THREAD_KEY).select("*", *thread_stats))

    def aggregate_skewed(df: DataFrame) -> DataFrame:
        # The broadcast side has only one row per hot key.
        return count_occurrences(
            df.join(
                broadcast(df.groupBy(THREAD_KEY).agg(*build_thread_stats(F.sum))),
                THREAD_KEY,
            )
        )

    return transform_with_skew_split(
        bags, hot_keys, aggregate_non_skewed, aggregate_skewed
    )


def _merge_counts(base: DataFrame, delta: DataFrame) -> DataFrame:
    """Return the current counts: those in `delta`, plus the `base` counts of all other threads."""
    if delta.isEmpty():
        return base
    tombstones = materialize_unless_small(
        delta.filter("word IS NULL").select(THREAD_KEY)
    )
    return lookup_join(
        base, tombstones, THREAD_KEY, "left_anti", portioned=True
    ).unionByName(delta.filter("word IS NOT NULL"))


def _apply_count_changes(
    base: DataFrame, delta: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return a new delta: the `delta` rows of unchanged threads, plus recomputed counts for changed threads.

    Each changed thread also gets a tombstone row with a null word, which masks its `base` counts even
    if no words remain.
    """
    changed_threads = materialize(changes.select(THREAD_KEY).distinct())
    current_counts = _merge_counts(base, delta)
    previous_counts = lookup_join(
        current_counts, changed_threads, THREAD_KEY, "left_semi", portioned=True
    )
    # Estimate size by comment count: a thread's counts take about as much space as its comment bags, or less.
    thread_sizes = current_counts.filter(col("word") == COMMENT).selectExpr(
        THREAD_KEY, "occurrences AS frequency"
    )
    key_frequencies = thread_sizes.union(
        estimate_key_frequencies(changes, [THREAD_KEY]).selectExpr(
            THREAD_KEY, "bigint(frequency)"
        )
    )
    updated_counts = _aggregate_bags(
        _counts_to_bags(previous_counts).union(changes),
        select_hot_keys(key_frequencies, [THREAD_KEY]),
    )
    unchanged_counts = lookup_join(
        delta, changed_threads, THREAD_KEY, "left_anti", portioned=True
    )
    return unchanged_counts.unionByName(updated_counts).unionByName(
        changed_threads, allowMissingColumns=True
    )


def _to_word_counts(counts: DataFrame, stop_words: StopWords) -> DataFrame:
    """Convert stored counts to the output format of `count_words`, where a null word represents the document."""
    is_term = ~col("word").isin(COMMENT, MARKED) & (
        col("words_in_doc") > SHORT_DOCUMENT_THRESHOLD
    )
    word_counts = counts.filter(col("is_document") & (is_term | (col("word") == POST)))
    return with_tf(
        text.remove_stop_words(
            word_counts.withColumn("word", nullif("word", lit(POST))), stop_words
        )
    )
