"""Preprocess raw documents into token IDs for language model training.

Each stage is a function of (spark, docs, sf_dir) that consumes the full output of the previous stage.
Its output is checkpointed to Parquet and read back, so a failure recomputes at most one stage. All
stages except the last preserve the document schema.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from threadloom.llm import bpe, jaccard_join, mixing, suffix_dedup, toxicity
from threadloom.llm.common.frames import working_space
from threadloom.session import build_session
from threadloom.sources.folder import DataFolder
from threadloom.storage.scratch import release


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents labelled in the `labels` table and drop all documents it scores as toxic.

    Null and empty texts are retained. If there are no labels, all documents are retained.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity(docs, DataFolder(spark, sf_dir).table("labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Group documents by Jaccard similarity >= 0.8 on five-word shingles and keep the lowest ID per group.

    Texts without words are not grouped and are retained. Duplicate rows are reduced to one.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 100-byte passages, keeping the first occurrence, and recompute `n_chars`.

    Documents whose text is entirely removed are dropped. Null and empty input texts are retained.
    """
    return suffix_dedup.deduplicate_passages(docs, window=100).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, downsampling any that exceeds both 5% of the documents and a uniform share.

    Documents with a null source are treated as a separate source.
    """
    return mixing.mix_sources(docs, mixing.build_capped_mixture(docs, max_share=0.05))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `position`, `n_tokens`, `token_ids` and a SHA-256 digest of the decoded text.

    Reading in `position` order reproduces the source interleaving. The digest lets a training job
    validate its own decoder against the corpus. Null and empty texts have a position but no tokens.
    """
    positioned_df = mixing.recover_positions(docs).select(
        "document.doc_id", "position", "document.text"
    )
    encoded_df = bpe.encode(
        positioned_df,
        bpe.load_standard_vocabulary(),
        round_trip=True,
        carried=["doc_id", "position"],
    )
    return encoded_df.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a data folder."""
    docs = DataFolder(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        with working_space(spark) as materialize:
            stage_df = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_df
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder that holds the documents and labels tables"
    )
    parser.add_argument(
        "out", help="a new folder to write the token ids to, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.out)
