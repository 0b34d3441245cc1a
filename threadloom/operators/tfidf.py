"""TF-IDF over documents that may consist of any number of texts.

Everything is derived from *word counts*, the table that `count_words` returns. A document's texts
are never concatenated, so even a document with a billion texts can be processed safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, sort_array

from threadloom.functions.text import (
    DEFAULT_STOP_WORDS,
    POST_MARKERS,
    StopWords,
    has_marker,
    tokens,
    remove_stop_words,
)
from threadloom.operators.joins import lookup_join, join_statistics
from threadloom.operators.sizes import (
    in_portions,
    materialize_narrow,
    repartition_small_input,
)
from threadloom.operators.skew import transform_with_skew_split, find_hot_keys
from threadloom.storage.scratch import materialize

# Documents of this many tokens or fewer count toward the corpus size but get no weights.
SHORT_DOCUMENT_THRESHOLD = 30


def tfidf(
    df: DataFrame,
    text_column: str,
    id_column: str = "id",
    output_id: str | None = None,
    stop_words: StopWords = DEFAULT_STOP_WORDS,
    short_document: int = SHORT_DOCUMENT_THRESHOLD,
    unique_ids: bool = False,
) -> DataFrame:
    """Compute TF-IDF for a DataFrame with an id and a text column. Rows that share an id form one document.

    Returns the id (renamed to `output_id` if given), word, tf, docs_with_word, idf and tfidf.
    Set `unique_ids` if ids are unique to count words within each row and avoid shuffling the text.
    """
    texts = df.select(id_column, text_column).toDF("document", "text")
    if unique_ids:
        counts = count_words_in_rows(texts, "document", stop_words, short_document)
    else:
        hot_keys = find_hot_keys(texts, ["document"])
        counts = count_words(
            texts, "document", hot_keys, stop_words, short_document=short_document
        )
    return compute_tfidf(materialize_narrow(counts), "document").withColumnRenamed(
        "document", output_id or id_column
    )


def count_words(
    texts: DataFrame,
    key: str,
    hot: DataFrame | None,
    stop_words: StopWords = DEFAULT_STOP_WORDS,
    required: Sequence[str] = (),
    short_document: int = SHORT_DOCUMENT_THRESHOLD,
    only: DataFrame | None = None,
) -> DataFrame:
    """Count words per document in `texts`, which must have a `text` column and the column named by `key`.

    Documents longer than `short_document` get one row per word, excluding stop words, with `occurrences`,
    `words_in_doc` and their ratio `tf`. Every document, regardless of length, also gets a sentinel row
    with a null `word`, so that one aggregation yields both document frequencies and the corpus size.

    Other columns of `texts` are document attributes: a value on any one text is propagated to all
    of the document's rows. A document is dropped if any flag in `required` is not true for it, or
    if any of its texts is marked as deleted, removed or a poll.

    `hot` holds the keys of documents with too many texts for one task. Rows with a null key or text
    are ignored. `only` optionally restricts counting to a small allowlist of `word` values, which
    get the same weights as they would with the full vocabulary.
    """
    passthrough_columns = [
        name for name in texts.columns if name not in (key, "text", *required)
    ]
    attributes = [*passthrough_columns, *required, "is_marked"]
    is_marked = has_marker("text", POST_MARKERS)
    document_filter = " AND ".join([*required, "NOT is_marked"])

    def aggregate_counts(words: DataFrame) -> DataFrame:
        filtered = remove_stop_words(
            words.filter(f"word IS NULL OR words_in_doc > {short_document}"), stop_words
        )
        if only is not None:
            allowlist = only.selectExpr("word", "true AS is_listed").distinct()
            filtered = filtered.join(allowlist, "word", "left").filter(
                "is_listed OR word IS NULL"
            )
        return filtered.groupBy(key, *passthrough_columns, "words_in_doc", "word").agg(
            expr("sum(occurrences) AS occurrences")
        )

    counts = transform_with_skew_split(
        texts.filter(f"{key} IS NOT NULL AND text IS NOT NULL").withColumn(
            "is_marked", is_marked
        ),
        hot,
        ordinary=lambda df: aggregate_counts(
            _tokenize_regular_documents(df, key, attributes, document_filter)
        ),
        large=lambda df: aggregate_counts(
            _preaggregate_skewed_documents(df, key, attributes, document_filter)
        ),
    )
    return with_tf(counts)


def count_words_in_rows(
    texts: DataFrame,
    key: str,
    stop_words: StopWords = DEFAULT_STOP_WORDS,
    short_document: int = SHORT_DOCUMENT_THRESHOLD,
) -> DataFrame:
    """Like `count_words` for one text per document, but run-length encode the sorted tokens to avoid a shuffle."""
    run_ends = "filter(sequence(1, size(words)), at -> NOT get(words, at - 1) <=> get(words, at))"
    counts = (
        repartition_small_input(
            texts.filter(
                col(key).isNotNull()
                & col("text").isNotNull()
                & ~has_marker("text", POST_MARKERS)
            )
        )
        .select(key, sort_array(tokens("text")).alias("words"))
        .selectExpr(
            "*",
            f"IF(size(words) > {max(short_document, 0)}, {run_ends}, array()) AS ends",
        )
        .selectExpr("*", "posexplode(array_append(ends, NULL)) AS (run, end)")
        .selectExpr(
            key,
            "bigint(size(words)) AS words_in_doc",
            "get(words, end - 1) AS word",
            "bigint(end - coalesce(get(ends, run - 1), 0)) AS occurrences",
        )
    )
    return with_tf(remove_stop_words(counts, stop_words))


def with_tf(counts: DataFrame) -> DataFrame:
    """Add the term frequency column `tf` to the word counts."""
    return counts.selectExpr(
        "*", "IF(word IS NULL, NULL, occurrences / words_in_doc) AS tf"
    )


def filter_term_rows(counts: DataFrame) -> DataFrame:
    """Drop the per-document sentinel rows (null `word`) from the word counts."""
    return counts.filter("word IS NOT NULL")


def compute_word_statistics(
    counts: DataFrame, *aggregations: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute `docs_with_word`, any extra `aggregations`, and `idf` = ln(documents / docs_with_word) per word.

    No smoothing is applied, and short documents count in the numerator only. Each `by` group is a
    separate corpus. The counts are scanned once.
    """
    per_word = materialize(
        counts.groupBy(*by, "word").agg(
            expr("count(*) AS docs_with_word"), *aggregations
        )
    )
    corpus_sizes = per_word.filter("word IS NULL").selectExpr(
        *by, "docs_with_word AS n_docs"
    )
    with_corpus_size = join_statistics(filter_term_rows(per_word), corpus_sizes, by)
    return with_corpus_size.selectExpr(
        *per_word.columns, "ln(n_docs / docs_with_word) AS idf"
    )


def compute_tfidf(
    counts: DataFrame, *columns: str, by: Sequence[str] = (), reused: bool = False
) -> DataFrame:
    """Return `columns`, word, tf, docs_with_word, idf and tfidf per document and word, excluding short documents.

    `counts` is scanned more than once, so materialize it first. Word frequencies are so skewed that
    the most common words cover most rows: once the vocabulary is too large to broadcast, only rows with
    rare words are shuffled. See `compute_word_statistics` for `by` and `lookup_join` for `reused`.
    """
    statistics = compute_word_statistics(counts, by=by)
    frequencies = statistics.withColumnRenamed("docs_with_word", "frequency")
    weighted = lookup_join(
        filter_term_rows(counts),
        statistics,
        [*by, "word"],
        frequencies=frequencies,
        reused=reused,
        portioned=True,
    )
    return weighted.selectExpr(
        *by, *columns, "word", "tf", "docs_with_word", "idf", "tf * idf AS tfidf"
    )


def _tokenize_regular_documents(
    texts: DataFrame, key: str, attributes: Sequence[str], document_filter: str
) -> DataFrame:
    """Return one row per token, shuffling the raw texts once to partition them by document.

    The document filter, length calculation and word count all reuse that partitioning, and
    filtered-out documents are never tokenized. A task holds the counts of all its documents,
    so the partition count scales with input size.
    """
    document_window = f"OVER (PARTITION BY {key})"
    return (
        in_portions(texts, key)
        .selectExpr(
            key,
            "text",
            *(f"max({name}) {document_window} AS {name}" for name in attributes),
        )
        .filter(document_filter)
        .withColumn("words", tokens("text"))
        .selectExpr(
            key,
            *attributes,
            "words",
            f"sum(size(words)) {document_window} AS words_in_doc",
        )
        .selectExpr(
            key,
            *attributes,
            "words_in_doc",
            "explode(array_append(words, NULL)) AS word",
            "1L AS occurrences",
        )
    )


def _preaggregate_skewed_documents(
    texts: DataFrame, key: str, attributes: Sequence[str], document_filter: str
) -> DataFrame:
    """Compute partial counts per word. Texts are tokenized map-side, so only the counts are shuffled."""
    counts = materialize(
        texts.withColumn("words", tokens("text"))
        .selectExpr(key, *attributes, "explode(array_append(words, NULL)) AS word")
        .groupBy(key, *attributes, "word")
        .agg(expr("count(*) AS occurrences"))
    )
    aggregations = [
        *(f"max({name}) AS {name}" for name in attributes),
        "sum(IF(word IS NULL, 0, occurrences)) AS words_in_doc",
    ]
    documents = (
        counts.groupBy(key).agg(*map(expr, aggregations)).filter(document_filter)
    )
    # Safe to broadcast: at most one row per hot key.
    return counts.drop(*attributes).join(broadcast(documents), key)
