"""Byte-level byte-pair encoding (BPE) and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. Most are already in the vocabulary, and a minimal perfect
hash resolves those in one probe. The rest are merged from their bytes using a heap of adjacent
pairs over a linked list, which is O(n log n) even for a megabyte of text without whitespace.

Token ids match tiktoken's. Encoding runs within each partition and requires no shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import count
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from threadloom.llm.common import arrays
from threadloom.llm.common.frames import sanitise_text
from threadloom.llm.pre_tokens import SPLIT_PATTERN, split
from threadloom.operators.sizes import repartition_small_input

# Maximum bit width of a token id, which also bounds the size of the broadcast vocabulary.
ID_BITS = 20

# Per-task merge cache limits: the number of entries, and the length in bytes of a cached pre-token.
CACHED_MERGES, CACHED_BYTES = 2**19, 48


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token bytes by id (empty if unused), a perfect hash from bytes to id, and a merge table.

    A token's hash selects a bucket, whose entry in `pilots` maps the token to a unique slot in `ids`.
    """

    tokens: pa.BinaryArray
    pilots: np.ndarray
    ids: np.ndarray
    byte_ids: list[int]
    merges: dict[int, int]

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a local tiktoken rank file, which has a base64-encoded token and its id on each line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from a token-to-id mapping. Lower ids have higher merge priority."""
        single_bytes = [bytes([byte]) for byte in range(256)]
        if not set(single_bytes) <= set(ranks) or max(ranks.values()) >> ID_BITS:
            raise ValueError(
                f"a vocabulary needs a token for every byte, and ids below {2**ID_BITS}"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split_at]] << ID_BITS | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        hashes = _hash_tokens(pa.array(list(ranks), pa.binary()))
        pilots = _find_pilots(hashes)
        ids = np.zeros(len(ranks), dtype=np.uint32)
        ids[_compute_slots(hashes, pilots[hashes % len(pilots)], len(ids))] = list(
            ranks.values()
        )
        tokens = pa.array(
            [tokens_by_id.get(rank, b"") for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        return cls(tokens, pilots, ids, [ranks[byte] for byte in single_bytes], merges)

    def look_up(self, pieces: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's candidate id from the perfect hash and whether it is an exact match (first tier)."""
        hashes = _hash_tokens(pieces)
        ids = self.ids[
            _compute_slots(
                hashes, self.pilots[hashes % len(self.pilots)], len(self.ids)
            )
        ]
        return ids, pc.equal(self.tokens.take(ids), pieces).to_numpy(
            zero_copy_only=False
        )

    def merge(self, piece: bytes) -> bytes:
        """Apply BPE merges, lowest rank first and leftmost on ties, and return the packed ids (second tier).

        Linked list nodes are indexed by their starting byte offset. Stale heap entries are skipped.
        """
        get_rank, n = self.merges.get, len(piece)
        # The sentinel -1 marks the list boundaries and nodes removed by a merge. It never matches a pair.
        ids = [self.byte_ids[byte] for byte in piece] + [-1]
        next_index = list(range(1, n + 2))
        prev_index = list(range(-1, n))
        heap = [
            rank << 32 | i
            for i in range(n - 1)
            if (rank := get_rank(ids[i] << ID_BITS | ids[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            entry = heappop(heap)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = next_index[left]
            if get_rank(ids[left] << ID_BITS | ids[right]) != rank:
                continue
            ids[left], ids[right] = rank, -1
            before = prev_index[left]
            after = next_index[right]
            next_index[left], prev_index[after] = after, left
            if (next_rank := get_rank(ids[before] << ID_BITS | rank)) is not None:
                heappush(heap, next_rank << 32 | before)
            if (next_rank := get_rank(rank << ID_BITS | ids[after])) is not None:
                heappush(heap, next_rank << 32 | left)
        ids = [token_id for token_id in ids if token_id >= 0]
        return pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: np.ndarray, n_ids: np.ndarray) -> pa.BinaryArray:
        """Decode concatenated id sequences with lengths `n_ids` into one byte string per sequence."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self.tokens):
            raise ValueError("an id is not in the vocabulary")
        data, token_lengths = arrays.unpack(self.tokens.take(ids))
        return arrays.pack(
            data,
            np.diff(
                arrays.lengths_to_offsets(token_lengths)[
                    arrays.lengths_to_offsets(n_ids)
                ]
            ),
        )


class Encoder:
    """Encodes batches of texts. Within a batch, each distinct pre-token is resolved once."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary = vocabulary
        self.pattern = pattern
        self.cached_merge = lru_cache(CACHED_MERGES)(vocabulary.merge)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        pre_tokens, n_pre_tokens = split(texts, self.pattern)
        dict_encoded = pre_tokens.dictionary_encode()
        distinct = dict_encoded.dictionary
        candidate_ids, is_token = self.vocabulary.look_up(distinct)
        merged = [
            (
                self.cached_merge(piece)
                if len(piece) <= CACHED_BYTES
                else self.vocabulary.merge(piece)
            )
            for piece in distinct.filter(~is_token).to_numpy(zero_copy_only=False)
        ]
        resolved = arrays.pack(candidate_ids, np.ones(len(distinct), dtype=int))
        resolved = pc.replace_with_mask(
            resolved, pa.array(~is_token), pa.array(merged, pa.binary())
        )
        ids, n_ids = arrays.unpack(resolved.take(dict_encoded.indices), np.uint32)
        return ids, np.diff(
            arrays.lengths_to_offsets(n_ids)[arrays.lengths_to_offsets(n_pre_tokens)]
        )


def load_standard_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Vocabulary.load(
        os.path.join(
            tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"
        )
    )


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
    carried: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row, returning the pass-through columns in `carried`, `n_tokens` and `token_ids`.

    `token_ids` is an array or, if `packed`, the little-endian uint32 binary format used by training
    shards. `round_trip` decodes the ids into a `decoded` column in the same pass. `pattern` must have
    no capturing groups. The default pattern uses Arrow's Unicode tables for letters and numbers;
    custom patterns use those of the regex package.

    - Special tokens are treated as ordinary text.
    - Null or empty text yields no tokens. Long text is not truncated. Invalid UTF-8 is replaced with U+FFFD.
    - Ties between pairs are broken by merging the leftmost first.
    - Document ids may be null or duplicated, and other columns are ignored.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def encode_batches(batches: arrays.Batches) -> arrays.Batches:
        encoder = Encoder(Vocabulary(**broadcast_vocab.value), pattern)
        for batch in arrays.rebatch_by_text_size(batches, 2**20):
            ids, n_ids = encoder.encode(batch["text"])
            id_lists = pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(n_ids), ids.view(np.int32)
            )
            columns = {name: batch[name] for name in carried} | {"n_tokens": n_ids}
            columns["token_ids"] = arrays.pack(ids, n_ids) if packed else id_lists
            if round_trip:
                columns["decoded"] = encoder.vocabulary.decode(ids, n_ids)
            yield pa.record_batch(columns)

    texts = repartition_small_input(documents.select(*carried, sanitise_text()))
    schema = "".join(f"`{name}` {dtype}, " for name, dtype in texts.dtypes[:-1])
    schema += f"n_tokens long, token_ids {'binary' if packed else 'array<int>'}"
    return texts.mapInArrow(encode_batches, schema + ", decoded binary" * round_trip)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids` (array or packed binary), returning `doc_id` and the `decoded` bytes.

    Null ids are skipped, and a null `token_ids` decodes to empty bytes. An out-of-vocabulary id raises an error.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    is_packed = encoded_df.select("token_ids").dtypes[0][1] == "binary"

    def decode_batches(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            column = batch["token_ids"]
            if is_packed:
                ids, n_ids = arrays.unpack(column, np.uint32)
            else:
                ids = column.flatten().to_numpy()
                n_ids = column.value_lengths().fill_null(0).to_numpy()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": Vocabulary(**broadcast_vocab.value).decode(ids, n_ids),
                }
            )

    ids_df = encoded_df.select(
        "doc_id",
        "token_ids" if is_packed else array_compact("token_ids").alias("token_ids"),
    )
    return ids_df.mapInArrow(
        decode_batches, f"doc_id {ids_df.dtypes[0][1]}, decoded binary"
    )


def _hash_tokens(pieces: pa.BinaryArray) -> np.ndarray:
    data, lengths = arrays.unpack(pieces)
    return arrays.hash_spans(data, arrays.lengths_to_offsets(lengths)[:-1], lengths)


def _compute_slots(hashes: np.ndarray, pilots: np.ndarray, n_slots: int) -> np.ndarray:
    """Map hashes to slots. A non-negative pilot seeds a rehash; a negative one encodes a singleton bucket's slot."""
    rehashed = arrays.mix64(
        hashes + pilots.astype(np.uint64) * arrays.GOLDEN
    ) % np.uint64(n_slots)
    return np.where(pilots < 0, ~pilots, rehashed.astype(np.int64))


def _find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find the pilots of a minimal perfect hash using hash and displace (Belazzougui et al., 2009).

    The largest buckets are placed first, while most slots are free. Singleton buckets fill the remaining slots.
    """
    if len(np.unique(hashes)) < len(hashes):
        raise ValueError("two tokens have the same 64-bit hash")
    pilots = np.zeros(len(hashes) // 2 + 1, dtype=np.int64)
    is_taken = np.zeros(len(hashes), dtype=bool)
    buckets = (hashes % len(pilots)).astype(np.int64)
    sizes = np.bincount(buckets, minlength=len(pilots))
    bucket_hashes = np.split(hashes[np.argsort(buckets)], np.cumsum(sizes))
    for bucket in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
        for first_pilot in count(step=32):
            slots = np.sort(
                _compute_slots(
                    bucket_hashes[bucket],
                    np.arange(first_pilot, first_pilot + 32)[:, None],
                    len(hashes),
                )
            )
            collisions = is_taken[slots].any(axis=1) | (
                slots[:, 1:] == slots[:, :-1]
            ).any(axis=1)
            if not collisions.all():
                pilots[bucket], is_taken[slots[collisions.argmin()]] = (
                    first_pilot + collisions.argmin(),
                    True,
                )
                break
    pilots[sizes == 1] = ~np.flatnonzero(~is_taken)
    return pilots
