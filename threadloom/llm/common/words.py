"""Tokenise a corpus once and materialize it in chunks that later passes read instead of the raw text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, struct

from threadloom.llm.common.arrays import (
    GOLDEN,
    Batches,
    mix64,
    hash_spans,
    split_words,
    rebatch_by_text_size,
    unpack,
)
from threadloom.llm.common.frames import WIDE_ROW_WRITE_OPTIONS, text_bytes
from threadloom.operators.sizes import repartition_small_input
from threadloom.storage.scratch import materialize_with_totals

CHUNK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class WordChunk:
    """A chunk of consecutive tokenised documents.

    Holds each document's passthrough columns (`carried`) and word count (`n_words`), and the
    64-bit hashes of all words (`words`).
    """

    number: int
    carried: pa.StructArray
    n_words: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, chunks: pa.RecordBatch | pa.Table, row_idx: int = 0) -> WordChunk:
        """Decode one row of the table returned by `build_word_chunks`."""
        n_words = np.frombuffer(chunks["n_words"][row_idx].as_py(), np.int64)
        vocabulary = np.frombuffer(chunks["vocabulary"][row_idx].as_py(), np.uint64)
        word_ids = pa.decompress(
            chunks["word_nos"][row_idx].as_py(),
            4 * int(n_words.sum()),
            "zstd",
            asbytes=True,
        )
        word_hashes = vocabulary[np.frombuffer(word_ids, np.int32)]
        return cls(
            chunks["chunk"][row_idx].as_py(),
            chunks["carried"][row_idx].values,
            n_words,
            word_hashes,
        )


def build_word_chunks(
    documents: DataFrame,
    *passthrough_cols: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> tuple[DataFrame, int]:
    """Return a materialized table with one row per `chunk` of documents, and the total word count.

    Words are split on ASCII whitespace, with A-Z lowercased. Documents are chunked within their
    partitions, so chunking needs no shuffle. Chunk ids are materialized with the data to keep them
    stable across retries.
    """
    input_df = repartition_small_input(
        documents.select(struct(*passthrough_cols).alias("carried"), text_bytes())
    )
    schema = (
        f"carried array<{input_df.schema['carried'].dataType.simpleString()}>, "
        "n_words binary, vocabulary binary, word_nos binary, total_words long"
    )
    chunks = input_df.mapInArrow(
        partial(_encode_word_chunks, chunk_bytes=chunk_bytes), schema
    )
    chunks_with_ids = chunks.withColumn("chunk", monotonically_increasing_id())
    materialized, totals = materialize_with_totals(
        chunks_with_ids, WIDE_ROW_WRITE_OPTIONS, words=F.sum("total_words")
    )
    return materialized, totals["words"] or 0


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every complete n-gram, in order of start position."""
    n_ngrams = max(len(word_hashes) - n + 1, 0)
    hashes = word_hashes[:n_ngrams]
    for offset in range(1, n):
        hashes = mix64(hashes * GOLDEN + word_hashes[offset : offset + n_ngrams])
    return hashes


def _encode_word_chunks(batches: Batches, chunk_bytes: int) -> Batches:
    for batch in rebatch_by_text_size(batches, chunk_bytes):
        word_hashes, n_words = map(
            np.concatenate,
            zip(*(_hash_words(part["text"]) for part in rebatch_by_text_size([batch]))),
        )
        encoded = pa.array(word_hashes).dictionary_encode()
        yield pa.record_batch(
            {
                "carried": pa.ListArray.from_arrays([0, len(batch)], batch["carried"]),
                "n_words": [n_words.tobytes()],
                "vocabulary": [encoded.dictionary.to_numpy().tobytes()],
                "word_nos": [
                    pa.compress(
                        encoded.indices.to_numpy().tobytes(), "zstd", asbytes=True
                    )
                ],
                "total_words": [len(word_hashes)],
            }
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_lengths = unpack(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, lengths, n_words = split_words(~is_space, text_lengths)
    return (
        hash_spans(np.frombuffer(data.tobytes().lower(), np.uint8), starts, lengths),
        n_words,
    )
