"""Queries that run each corpus operator on its full input table in a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from threadloom.llm import bpe, mixing
from threadloom.llm.embedding_dedup import group_similar_embeddings
from threadloom.llm.hilbert_search import find_nearest_neighbours
from threadloom.llm.jaccard_join import jaccard_groups
from threadloom.llm.language_id import identify_languages, train_language_model
from threadloom.llm.licenses import scan_licenses
from threadloom.llm.lm_scoring import score_texts
from threadloom.llm.suffix_dedup import remove_repeats
from threadloom.llm.toxicity import score_toxicity, train_toxicity
from threadloom.sources.folder import DataFolder


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(DataFolder(spark, data_dir).table("documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five folds held out."""
    folder = DataFolder(spark, data_dir)
    documents = folder.table("documents")
    is_held_out = _in_fold(0, of=5)
    model = train_toxicity(documents.filter(~is_held_out), folder.table("labels"))
    scored_df = score_toxicity(documents.select("doc_id", "text"), model).select(
        "document.doc_id", "score"
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    vectors = DataFolder(spark, data_dir).table("embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    documents = DataFolder(spark, data_dir).table("documents")
    is_held_out = _in_fold(0, of=5)
    predictions_df = identify_languages(
        documents, train_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group at a cosine similarity threshold of 0.9."""
    return group_similar_embeddings(
        DataFolder(spark, data_dir).table("embeddings"), min_cosine=0.9
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a mixture that caps the share of each source."""
    documents = (
        DataFolder(spark, data_dir).table("documents").select("doc_id", "source")
    )
    scheduled_df = mixing.schedule_sources(
        documents, mixing.build_capped_mixture(documents)
    )
    return scheduled_df.select("document.*", *scheduled_df.drop("document").columns)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and links at a Jaccard threshold of 0.85 on four-word shingles."""
    return jaccard_groups(
        DataFolder(spark, data_dir).table("documents"), shingle_words=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 100 bytes. Return per-document counts and a digest of the remaining bytes."""
    documents = DataFolder(spark, data_dir).table("documents").select("doc_id", "text")
    return remove_repeats(documents, window=100).selectExpr(
        "document.doc_id",
        "bigint(coalesce(octet_length(document.text), 0)) AS n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with one of seven folds held out."""
    scored_df = score_texts(
        DataFolder(spark, data_dir).table("documents"),
        trains=~_in_fold(2, of=7),
        order=3,
    )
    return scored_df.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    documents = DataFolder(spark, data_dir).table("documents")
    return bpe.encode(
        documents,
        bpe.load_standard_vocabulary(tokenizer_dir),
        packed=True,
        round_trip=True,
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
