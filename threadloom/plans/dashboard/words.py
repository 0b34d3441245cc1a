"""Word-level analysis: keywords, related words, keyword clusters and stop word candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
)

from threadloom.functions.text import (
    StopWords,
    is_readable_comment,
    tokens,
    remove_stop_words,
)
from threadloom.operators.graphs import connected_components
from threadloom.operators.joins import lookup_join, join_statistics
from threadloom.operators.ranking import get_top_k, get_top_k_per_group
from threadloom.operators.sizes import (
    in_portions,
    materialize_unless_small,
    repartition_small_input,
)
from threadloom.operators.tfidf import filter_term_rows
from threadloom.plans.dashboard.search import desc_rounded
from threadloom.plans.models.threads import THREAD_KEY
from threadloom.storage.scratch import materialize

TOP_WORDS = 100
KEYWORDS_PER_THREAD = 10
RELATED_PER_TOPIC = 10

# Related words must co-occur in at least MIN_SHARED_THREADS threads. Keyword edges also require a
# Jaccard index of at least 1 / LINK_RATIO_DENOMINATOR.
MIN_SHARED_THREADS = 2
LINK_RATIO_DENOMINATOR = 50

# A stop word candidate must appear in at least 1 / STOP_WORD_RATIO_DENOMINATOR of the comments.
STOP_WORD_RATIO_DENOMINATOR = 100


def get_hottest_words(vocabulary: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the `k` highest-scoring words."""
    ranked = get_top_k(
        vocabulary.filter("word_score IS NOT NULL"), [desc("word_score"), "word"], k
    )
    return ranked.select("rank_no", "word", "docs_with_word", "word_score")


def extract_keywords(tfidf: DataFrame, k: int = KEYWORDS_PER_THREAD) -> DataFrame:
    """Return each thread's top `k` words by TF-IDF."""
    ranked = get_top_k_per_group(
        tfidf, [THREAD_KEY], [desc_rounded("tfidf"), "word"], k
    )
    return ranked.select(THREAD_KEY, "rank_no", "word", "tfidf")


def find_related_words(
    word_counts: DataFrame, topics: DataFrame, k: int = RELATED_PER_TOPIC
) -> DataFrame:
    """Return the top `k` related words per topic, ranked by the Jaccard index of their thread sets.

    Words are paired only with the topics in the same thread, which avoids generating all word pairs.
    """
    thread_words = materialize(filter_term_rows(word_counts).select(THREAD_KEY, "word"))
    word_doc_freq = thread_words.groupBy("word").agg(expr("count(*) AS with_word"))
    thread_topics = thread_words.join(topics, "word", "left_semi").withColumnRenamed(
        "word", "topic"
    )
    topic_doc_freq = thread_topics.groupBy("topic").agg(expr("count(*) AS with_topic"))
    topics_by_thread = thread_topics.groupBy(THREAD_KEY).agg(
        expr("collect_list(topic) AS topics")
    )
    similarities = (
        lookup_join(
            thread_words, materialize_unless_small(topics_by_thread), THREAD_KEY
        )
        .selectExpr("explode(topics) AS topic", "word")
        .filter("word != topic")
        .groupBy("topic", "word")
        .agg(expr("count(*) AS n_shared"))
        .filter(f"n_shared >= {MIN_SHARED_THREADS}")
        .join(word_doc_freq, "word")
        .join(materialize_unless_small(topic_doc_freq), "topic")
        .selectExpr(
            "topic",
            "word",
            "n_shared",
            "n_shared / (with_topic + with_word - n_shared) AS overlap",
        )
    )
    ranked = get_top_k_per_group(similarities, ["topic"], [desc("overlap"), "word"], k)
    return ranked.select("topic", "rank_no", "word", "n_shared", "overlap")


def build_keyword_edges(tfidf: DataFrame) -> DataFrame:
    """Return (`node`, `neighbour`) edges, in both directions, between keywords that often co-occur in threads.

    Each thread has at most ten keywords, so it yields at most 45 pairs. Most pairs are unique and
    each task holds its aggregation state in memory, so the pairs are split into chunks for counting.
    """
    keywords_by_thread = materialize(
        extract_keywords(tfidf)
        .groupBy(THREAD_KEY)
        .agg(sort_array(collect_list("word")).alias("words"))
    )
    keyword_doc_freq = materialize_unless_small(
        keywords_by_thread.select(explode("words").alias("word"))
        .groupBy("word")
        .count()
    )
    exploded = keywords_by_thread.selectExpr(
        "words", "posexplode(words) AS (place, one)"
    )
    keyword_pairs = exploded.selectExpr(
        "one", "explode(slice(words, place + 2, size(words))) AS other"
    )
    pair_counts = (
        in_portions(keyword_pairs, "one", "other", growth=(KEYWORDS_PER_THREAD - 1) / 2)
        .groupBy("one", "other")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= MIN_SHARED_THREADS)
    )
    for join_key in ("one", "other"):
        pair_counts = lookup_join(
            materialize_unless_small(pair_counts),
            keyword_doc_freq.toDF(join_key, f"with_{join_key}"),
            join_key,
        )
    edges = pair_counts.filter(
        f"{LINK_RATIO_DENOMINATOR} * shared >= with_one + with_other - shared"
    )
    return edges.selectExpr("stack(2, one, other, other, one) AS (node, neighbour)")


def cluster_keywords(tfidf: DataFrame) -> DataFrame:
    """Return each linked keyword with its degree and its connected component's label (first word) and size."""
    edges = materialize(build_keyword_edges(tfidf))
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(
        count("*").alias("group_size")
    )
    degrees = edges.groupBy("node").agg(count("*").alias("n_links"))
    return (
        lookup_join(components, materialize_unless_small(component_sizes), "component")
        .join(degrees, "node")
        .selectExpr("node AS word", "n_links", "component AS group_word", "group_size")
    )


def find_stop_word_candidates(comments: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return words that appear in at least 1% of readable comments and are not yet on the stop list."""
    readable_comments = repartition_small_input(
        comments.filter(is_readable_comment()).select("id", "community", "body"), "id"
    )
    # For each comment, emit its tokens, its distinct tokens and one null sentinel. This lets a single
    # pass count word occurrences, comments per word and total comments.
    token_rows = (
        readable_comments.select("community", tokens("body").alias("words"))
        .selectExpr(
            "community",
            "size(words) AS n",
            "concat(words, array_distinct(words), array(NULL)) AS entries",
        )
        .selectExpr("community", "n", "posexplode_outer(entries) AS (place, word)")
    )
    word_counts = materialize(
        token_rows.groupBy("word", "community")
        .agg(
            expr("count_if(place >= n) AS n_comments"),
            expr("count_if(place < n) AS n_occurrences"),
        )
        .groupBy("word")
        .agg(
            expr("sum(n_comments) AS n_comments"),
            expr("sum(n_occurrences) AS n_occurrences"),
            expr("count(community) AS n_communities"),
        )
    )
    total_comments = word_counts.filter("word IS NULL").selectExpr(
        "n_comments AS total"
    )
    frequent_words = join_statistics(word_counts, total_comments).filter(
        f"word IS NOT NULL AND {STOP_WORD_RATIO_DENOMINATOR} * n_comments >= total"
    )
    return remove_stop_words(frequent_words, stop_words).selectExpr(
        *word_counts.columns, "n_comments / total AS comment_share"
    )
