"""Exact Jaccard similarity self-join on word n-gram sets, using set relations to skip redundant work.

Spark reduces the join to small tiles of candidate sets:

1. Compute each shingle's document frequency across the corpus. A shingle unique to one document
   cannot be in any intersection, so sets keep only their shared shingles, rarest first. Sets with
   too few shared shingles to reach the threshold are pruned, which eliminates most of them.
2. Collapse sets into one node if they are identical, or match and differ only in unshared shingles.
3. Matching sets share a prefix shingle. The leader of each prefix shingle's posting list is its
   minimum node, and a set is shuffled once per distinct leader rather than once per shingle. Large
   leader groups are split into buckets (the `lane` column), and each pair of buckets forms a tile.

Each tile is joined with index-level and answer-level skipping (Wang, Qin, Lin, Zhang and Chang,
"Leveraging Set Relations in Exact Set Similarity Join", 2017): see `BlockIndex` and `OverlapCounter`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from threadloom.llm.common import arrays
from threadloom.llm.common.counting import (
    KEYS_PER_SHARD,
    REQUEST_SCHEMA,
    ShardedCounter,
    decode_totals,
)
from threadloom.llm.common.frames import (
    WIDE_ROW_WRITE_OPTIONS,
    fingerprint,
    compute_num_partitions,
    working_space,
)
from threadloom.llm.common.links import (
    LINK_COUNTS_SCHEMA,
    LinkCounter,
    resolve_components,
    build_duplicate_groups,
)
from threadloom.llm.common.words import (
    CHUNK_BYTES,
    WordChunk,
    hash_ngrams,
    build_word_chunks,
)
from threadloom.operators.batches import rebatch_by_key
from threadloom.operators.joins import lookup_join
from threadloom.operators.ranking import get_top_k_per_group
from threadloom.storage.scratch import materialize, release

SHINGLES_PER_BUCKET = 2**18

# When link counts aren't needed, leader groups with more buckets than this are first searched for a dominant component.
SKEW_THRESHOLD_BUCKETS = 8

KEY_TYPE = "struct<high: long, low: long>"


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard threshold stored as the fraction `above / below` to avoid rounding errors."""

    above: int
    below: int

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap between a set of this size and any matching set."""
        return -(-size * self.above // self.below)

    def least_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return -(-(size + other_size) * self.above // (self.above + self.below))


def jaccard_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    chunk_bytes: int = CHUNK_BYTES,
    shingles_per_lane: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles`, `component_id` (the minimum id in the row's
    connected component) and `n_links`. Text is tokenised on ASCII whitespace with A-Z lowercased, and
    shingles are compared by 64-bit hash. `chunk_bytes` and `shingles_per_lane` affect memory use but
    never the result.

    - A text shorter than `shingle_words` has one shingle. Null or blank text has no shingles or links.
    - Texts are never truncated. The threshold is inclusive.
    - Each row is a document: duplicate rows link to each other, and sharing an id does not create a link.
    - Rows with null ids are matched as usual; `component_id` is null only if all ids in the component are.
    - Columns other than `doc_id` and `text` are ignored.
    """
    with working_space(documents.sparkSession) as materialize_result:
        grouped = _assign_components(
            documents,
            shingle_words,
            threshold,
            chunk_bytes,
            shingles_per_lane,
            all_links=True,
        )
        return materialize_result(
            grouped.select(
                "doc_id",
                "n_shingles",
                col("first.doc_id").alias("component_id"),
                "n_links",
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    shingles_per_lane: int = SHINGLES_PER_BUCKET,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each `jaccard_groups` component, preserving all columns.

    Null ids sort last, and ties are broken by hash. Texts with no words belong to no group and are
    kept, but rows with the same id and text are always deduplicated.

    Link counts aren't needed here, so very large near-duplicate groups skip the all-pairs comparison.
    Texts are not shuffled if there are no duplicate rows and the keys to drop are small enough to broadcast.
    """
    with working_space(documents.sparkSession) as materialize_result:
        grouped = _assign_components(
            documents,
            shingle_words,
            threshold,
            CHUNK_BYTES,
            shingles_per_lane,
            all_links=False,
        )
        row_flags = grouped.groupBy("row_key").agg(
            expr("count(*) > 1 AS is_repeated"),
            expr("bool_or(row_key != first.row_key) AS is_surplus"),
        )
        duplicates = materialize_result(row_flags.filter("is_repeated OR is_surplus"))
    keyed = documents.select(
        struct("*").alias("row"), fingerprint("doc_id", "text").alias("row_key")
    )
    if not duplicates.filter("is_repeated").isEmpty():
        keyed = get_top_k_per_group(
            keyed, ["row_key"], [to_json(col("row").dropFields("text"))], 1
        )
    return keyed.join(
        duplicates.filter("is_surplus").select("row_key"), "row_key", "left_anti"
    ).select("row.*")


class BlockIndex:
    """Inverted index of set prefixes. Each posting list has one block per set size, sorted by position.

    The overlap of two sets is bounded by the shingles remaining in each from their first common
    shingle onward. The required overlap depends only on their sizes, so one check can prune a whole
    block, and a block scan can stop at the first entry that fails the position filter.
    """

    def __init__(self, tile: Tile, threshold: JaccardThreshold):
        self.tile, self.threshold = tile, threshold
        targets = tile.targets
        n_prefix = tile.n_prefix[targets]
        set_ids = np.repeat(targets, n_prefix)
        shingles = tile.shingles[arrays.concat_ranges(tile.offsets[targets], n_prefix)]
        positions = arrays.concat_ranges(tile.n_unshared[targets], n_prefix)
        order = np.lexsort((positions, tile.sizes[set_ids], shingles))
        self.sets = set_ids[order]
        shingles = shingles[order]
        is_block_start = arrays.is_run_start(shingles, tile.sizes[self.sets])
        self.block_starts = np.flatnonzero(is_block_start)
        self.block_sizes = tile.sizes[self.sets[self.block_starts]]
        self.first_blocks = arrays.lengths_to_offsets(
            np.bincount(shingles[self.block_starts], minlength=tile.n_distinct)
        )
        self.block_and_position = (np.cumsum(is_block_start) - 1) << 32 | positions[
            order
        ]

    def candidates(self, probe: int) -> np.ndarray:
        """Return a mask of the tile's sets that pass the size, prefix and position filters for `probe`."""
        size = self.tile.sizes[probe]
        prefix = self.tile.shingles_of(probe)[: self.tile.n_prefix[probe]]
        n_blocks = self.first_blocks[prefix + 1] - self.first_blocks[prefix]
        blocks = arrays.concat_ranges(self.first_blocks[prefix], n_blocks)
        min_overlap = self.threshold.least_overlap(size, self.block_sizes[blocks])
        max_position = self.block_sizes[blocks] - min_overlap
        is_eligible = (
            self.tile.n_unshared[probe] + arrays.lengths_to_segment_ids(n_blocks)
            <= size - min_overlap
        ) & (max_position >= 0)
        starts = self.block_starts[blocks[is_eligible]]
        stops = np.searchsorted(
            self.block_and_position,
            blocks[is_eligible] << 32 | max_position[is_eligible],
            "right",
        )
        is_candidate = np.zeros(len(self.tile.sizes), dtype=bool)
        is_candidate[self.sets[arrays.concat_ranges(starts, stops - starts)]] = True
        return is_candidate


class OverlapCounter:
    """Computes a set's overlap with every set in the tile, incrementally from a similar set where possible.

    Given the overlaps of a base set B, |R ∩ S| = |B ∩ S| + |(R − B) ∩ S| − |(B − R) ∩ S|. A
    near-duplicate R therefore only scans the posting lists of the few shingles where it differs from B.
    """

    def __init__(self, tile: Tile):
        self.tile = tile
        self.holders = _InvertedIndex(tile.shingles, np.diff(tile.offsets))

    def bases(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield `(probe, base, base_overlaps)` for each probe set. The base is a similar set or the probe itself."""
        n_shared = np.diff(self.tile.offsets)
        is_pending = self.tile.is_probe.copy()
        for base in np.flatnonzero(is_pending):
            if is_pending[base]:
                overlaps = self.holders.count(self.tile.shingles_of(base))
                n_differences = n_shared[base] + n_shared - 2 * overlaps
                similar = np.flatnonzero(is_pending & (n_differences < n_shared))
                is_pending[similar] = False
                yield from ((probe, base, overlaps) for probe in similar)

    def derived(self, probe: int, base: int, base_overlaps: np.ndarray) -> np.ndarray:
        """Derive the overlaps of `probe` from those of `base`."""
        if probe == base:
            return base_overlaps
        probe_shingles = self.tile.shingles_of(probe)
        base_shingles = self.tile.shingles_of(base)
        delta = np.zeros(self.tile.n_distinct, dtype=np.int8)
        delta[probe_shingles] += 1
        delta[base_shingles] -= 1
        added = probe_shingles[delta[probe_shingles] > 0]
        removed = base_shingles[delta[base_shingles] < 0]
        return base_overlaps + self.holders.count(added) - self.holders.count(removed)


class Tile:
    """The sets in one or two buckets of a leader group. The first bucket is the probe side; the last is indexed."""

    def __init__(self, rows: pa.RecordBatch):
        self.nodes, self.copies, self.sizes, self.n_prefix, buckets = (
            rows[name].to_numpy()
            for name in ("node", "copies", "n_shingles", "n_prefix", "lane")
        )
        hashes, n_shared = arrays.unpack(rows["shared"], np.uint64)
        distinct_hashes, self.shingles = np.unique(hashes, return_inverse=True)
        self.n_distinct = len(distinct_hashes)
        self.offsets = arrays.lengths_to_offsets(n_shared)
        self.n_unshared = self.sizes - n_shared
        other_buckets = rows["other_lane"].to_numpy()
        self.is_one_lane = buckets[0] == other_buckets[0]
        self.is_probe = buckets <= other_buckets
        self.targets = np.flatnonzero(buckets >= other_buckets)
        leader_lists = rows["earlier_leaders"]
        self.leader_offsets = arrays.lengths_to_offsets(
            leader_lists.value_lengths().to_numpy()
        )
        self.earlier_leaders = np.unique(
            leader_lists.flatten().to_numpy(), return_inverse=True
        )[1]
        self.followers = _InvertedIndex(
            self.earlier_leaders, np.diff(self.leader_offsets)
        )

    def shingles_of(self, set_id: int) -> np.ndarray:
        """Return a set's shared shingles, rarest first."""
        return self.shingles[self.offsets[set_id] : self.offsets[set_id + 1]]

    def owns(self, probe: int) -> np.ndarray:
        """Return a mask of sets to compare with `probe` here. Each pair is compared once, under its smallest common leader."""
        earlier_leaders = self.earlier_leaders[
            self.leader_offsets[probe] : self.leader_offsets[probe + 1]
        ]
        is_owned = self.followers.count(earlier_leaders) == 0
        return (
            is_owned & (self.nodes < self.nodes[probe])
            if self.is_one_lane
            else is_owned & ~self.is_probe
        )

    def links(self, threshold: JaccardThreshold) -> pa.RecordBatch:
        """Return the link counts for the pairs assigned to this tile."""
        index = BlockIndex(self, threshold)
        overlap_counter = OverlapCounter(self)
        link_counter = LinkCounter(self.nodes, self.copies)
        for probe, base, base_overlaps in overlap_counter.bases():
            is_owned = self.owns(probe)
            if is_owned.any() and len(
                candidates := np.flatnonzero(is_owned & index.candidates(probe))
            ):
                overlap = overlap_counter.derived(probe, base, base_overlaps)[
                    candidates
                ]
                matches = candidates[
                    overlap
                    >= threshold.least_overlap(
                        self.sizes[probe], self.sizes[candidates]
                    )
                ]
                link_counter.add(np.full(len(matches), probe), matches)
        return link_counter.rows()


class _InvertedIndex:
    """Maps densely numbered items to the sets that contain them. Built from the sets' concatenated items."""

    def __init__(self, items: np.ndarray, set_lengths: np.ndarray):
        self.n_sets = len(set_lengths)
        self.sets = arrays.lengths_to_segment_ids(set_lengths)[np.argsort(items)]
        self.lengths = np.bincount(items)
        self.starts = arrays.lengths_to_offsets(self.lengths)

    def count(self, items: np.ndarray) -> np.ndarray:
        """Count how many of `items` each set contains."""
        return np.bincount(
            self.sets[arrays.concat_ranges(self.starts[items], self.lengths[items])],
            minlength=self.n_sets,
        )


def _assign_components(
    documents: DataFrame,
    n: int,
    min_similarity: float,
    chunk_bytes: int,
    shingles_per_lane: int,
    all_links: bool,
) -> DataFrame:
    """Return each row's `doc_id`, `row_key`, `n_shingles` and component's `first` row. Exact `n_links` requires `all_links`."""
    if n < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    threshold = JaccardThreshold(
        *Fraction(min_similarity).limit_denominator(10**6).as_integer_ratio()
    )
    sets = _build_candidate_sets(documents, n, threshold, chunk_bytes)
    sets = sets.withColumn(
        "identity", expr("struct(doc_id IS NULL AS is_last, doc_id, row_key)")
    )
    representative_aggs = [
        any_value(name).alias(name) for name in ("n_shingles", "shared", "prefix")
    ]
    nodes = materialize(
        sets.filter("key IS NOT NULL")
        .groupBy("key")
        .agg(
            expr("min(identity) AS first_id"),
            expr("count(*) AS copies"),
            *representative_aggs,
        )
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "load": expr("length(shared) DIV 8"),
            }
        ),
        options=WIDE_ROW_WRITE_OPTIONS,
    )
    link_counts = _compute_link_counts(nodes, threshold, shingles_per_lane, all_links)
    rows = sets.drop("shared", "prefix")
    return (
        lookup_join(
            rows.filter("key IS NOT NULL"),
            build_duplicate_groups(nodes, link_counts),
            "key",
            "left",
        )
        .unionByName(rows.filter("key IS NULL"), allowMissingColumns=True)
        .withColumns(
            {
                "first": coalesce("component_id", "identity"),
                "n_links": expr("coalesce(n_links, 0)"),
            }
        )
    )


def _build_candidate_sets(
    documents: DataFrame, n: int, threshold: JaccardThreshold, chunk_bytes: int
) -> DataFrame:
    """Materialize one row per document, populating `key`, `shared` and `prefix` for sets that could have links."""
    row_key = fingerprint("doc_id", "text").alias("row_key")
    chunks, n_words = build_word_chunks(
        documents, "doc_id", row_key, chunk_bytes=chunk_bytes
    )
    # Collisions inflate a frequency equally for all documents, so short keys add work but never lose a link.
    counter = ShardedCounter(
        compute_num_partitions(documents.sparkSession, n_words, KEYS_PER_SHARD),
        key_bytes=4,
    )

    def build_count_requests(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            for chunk in (WordChunk.read(batch, i) for i in range(len(batch))):
                yield counter.questions(
                    chunk.number,
                    *np.unique(_build_shingle_sets(chunk, n)[0], return_counts=True),
                )

    def prune_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _prune_shingle_sets(
            WordChunk.read(rows), decode_totals(responses), n, threshold
        )

    id_type = documents.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, row_key {KEY_TYPE}, n_shingles long, key {KEY_TYPE}, shared binary, prefix array<long>"
    frequencies = materialize(
        counter.answers(chunks.mapInArrow(build_count_requests, REQUEST_SCHEMA)),
        options=WIDE_ROW_WRITE_OPTIONS,
    )
    pruned = (
        chunks.groupBy("chunk")
        .cogroup(frequencies.groupBy("chunk"))
        .applyInArrow(prune_chunk, schema)
    )
    sets = materialize(pruned, options=WIDE_ROW_WRITE_OPTIONS)
    release(chunks, frequencies)
    return sets


def _build_shingle_sets(chunk: WordChunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes as one flat array, along with the set sizes."""
    padded_lengths = np.where(chunk.n_words > 0, np.maximum(chunk.n_words, n), 0)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], dtype=np.uint64)
    padded[arrays.concat_ranges(offsets[:-1], chunk.n_words)] = chunk.words
    n_shingles = np.maximum(padded_lengths - n + 1, 0)
    shingles = hash_ngrams(padded, n)[arrays.concat_ranges(offsets[:-1], n_shingles)]
    for doc_shingles in np.split(shingles, np.cumsum(n_shingles)):
        doc_shingles.sort()
    doc_indices = arrays.lengths_to_segment_ids(n_shingles)
    is_first = arrays.is_run_start(shingles, doc_indices)
    return shingles[is_first], np.bincount(
        doc_indices[is_first], minlength=len(n_shingles)
    )


def _prune_shingle_sets(
    chunk: WordChunk, totals: np.ndarray, n: int, threshold: JaccardThreshold
) -> pa.Table:
    shingles, sizes = _build_shingle_sets(chunk, n)
    doc_indices, frequencies = (
        arrays.lengths_to_segment_ids(sizes),
        totals[np.unique(shingles, return_inverse=True)[1]],
    )
    n_shared = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    n_prefix = np.maximum(n_shared - threshold.least_partner(sizes) + 1, 0) * (
        sizes > 0
    )
    n_shared[n_prefix == 0] = 0
    shingles, doc_indices, frequencies = (
        column[n_prefix[doc_indices] > 0]
        for column in (shingles, doc_indices, frequencies)
    )
    # If the shared shingles alone link two sets of this size, unshared shingles contribute only their count to the key.
    is_masked = (frequencies == 1) & (
        n_shared >= threshold.least_overlap(sizes, sizes)
    )[doc_indices]
    keys = np.zeros((2, len(sizes)), dtype=np.uint64)
    key_hashes = np.where(is_masked, arrays.GOLDEN, shingles)
    np.add.at(keys[0], doc_indices, key_hashes)
    np.add.at(keys[1], doc_indices, arrays.mix64(key_hashes))
    order = np.lexsort((frequencies, doc_indices))
    shared = shingles[order[frequencies[order] > 1]]
    prefixes = shared[
        arrays.concat_ranges(arrays.lengths_to_offsets(n_shared)[:-1], n_prefix)
    ]
    return pa.table(
        {
            "doc_id": chunk.carried.field("doc_id"),
            "row_key": chunk.carried.field("row_key"),
            "n_shingles": sizes,
            "key": pa.StructArray.from_arrays(
                keys.view(np.int64), ["high", "low"], mask=pa.array(n_prefix == 0)
            ),
            "shared": arrays.pack(shared, n_shared),
            "prefix": pa.ListArray.from_arrays(
                arrays.lengths_to_offsets(n_prefix), prefixes.view(np.int64)
            ),
        }
    )


def _compute_link_counts(
    nodes: DataFrame,
    threshold: JaccardThreshold,
    shingles_per_lane: int,
    all_links: bool,
) -> DataFrame:
    """Compute link counts for all tiles. Without `all_links`, links between already connected sets may be omitted."""
    sets = nodes.selectExpr(
        "node", "copies", "n_shingles", "size(prefix) AS n_prefix", "shared"
    )

    def join_buckets(assignments: DataFrame, other_buckets_expr: str) -> DataFrame:
        return (
            assignments.join(sets, "node")
            .selectExpr(
                *sets.columns,
                "leader",
                "earlier_leaders",
                "lane",
                f"explode({other_buckets_expr}) AS other_lane",
            )
            .withColumn(
                "tile",
                expr(
                    "concat_ws(' ', leader, least(lane, other_lane), greatest(lane, other_lane))"
                ),
            )
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(partial(_join_tiles, threshold=threshold), LINK_COUNTS_SCHEMA)
        )

    memberships = _assign_to_leaders(nodes, threshold)
    bucketed, bucket_counts = _assign_buckets(
        memberships.withColumn("is_united", lit(False)), shingles_per_lane
    )
    unresolved_pairs_expr = "sequence(0L, IF(is_united, n_open_lanes, n_lanes) - 1)"
    if (
        all_links
        or bucket_counts.filter(f"n_lanes > {SKEW_THRESHOLD_BUCKETS}").isEmpty()
    ):
        return join_buckets(bucketed, unresolved_pairs_expr)
    # Joining adjacent buckets connects most of a skewed group. Only the remaining sets need comparing with every bucket.
    skewed = bucketed.filter(f"n_lanes > {SKEW_THRESHOLD_BUCKETS}").withColumn(
        "earlier_leaders", array().cast("array<long>")
    )
    initial_links = materialize(
        join_buckets(
            skewed, "sequence(greatest(lane - 1, 0), least(lane + 1, n_lanes - 1))"
        )
    )
    with_components = materialize(
        memberships.join(resolve_components(initial_links), "node", "left")
    )
    component_sizes = (
        with_components.filter("component IS NOT NULL")
        .groupBy("leader", "component")
        .count()
    )
    largest_components = materialize(
        component_sizes.groupBy("leader").agg(
            expr("max_by(component, count) AS largest")
        )
    )
    flagged = lookup_join(
        with_components, largest_components, "leader", "left"
    ).selectExpr("*", "(component = largest) IS TRUE is_united")
    return initial_links.union(
        join_buckets(
            _assign_buckets(materialize(flagged), shingles_per_lane)[0],
            unresolved_pairs_expr,
        )
    )


def _assign_to_leaders(nodes: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return one row per `node` and distinct `leader` of its prefix posting lists, with its `earlier_leaders`.

    Posting lists are keyed by size class so that a very large set isn't replicated to every small set it contains.
    A matching pair shares a posting list in the smaller set's size class, early enough in that set's prefix.
    """
    numerator = threshold.above
    denominator = threshold.below
    join_keys = ["shingle", "size_class"]
    size_class = "floor(log(4, n_shingles))"
    min_size_class = (
        f"floor(log(4, greatest(n_shingles * {numerator} DIV {denominator}, 1)))"
    )
    nodes_by_class = nodes.selectExpr(
        "*", f"explode(sequence({min_size_class}, {size_class})) AS size_class"
    )
    postings = nodes_by_class.selectExpr(
        "node",
        "n_shingles",
        "load",
        "size_class",
        "posexplode(prefix) AS (place, shingle)",
    )
    may_be_smaller = f"size_class = {size_class} AND (load - place) * {numerator + denominator} >= 2 * n_shingles * {numerator}"
    posting_lists = postings.groupBy(*join_keys).agg(
        expr("min(node) AS leader"),
        expr(f"count(*) > 1 AND bool_or({may_be_smaller}) AS may_link"),
    )
    with_leader = lookup_join(
        postings, posting_lists.filter("may_link").drop("may_link"), join_keys
    )
    node_leaders = materialize(
        with_leader.groupBy("node", "load").agg(
            expr("sort_array(collect_set(leader)) AS leaders")
        )
    )
    memberships = node_leaders.selectExpr(
        "node", "load", "leaders", "posexplode(leaders) AS (n_earlier, leader)"
    )
    return memberships.selectExpr(
        "node", "load", "leader", "slice(leaders, 1, n_earlier) AS earlier_leaders"
    )


def _assign_buckets(
    memberships: DataFrame, shingles_per_lane: int
) -> tuple[DataFrame, DataFrame]:
    """Return memberships with their bucket (`lane`), and bucket counts per leader. `is_united` sets get the last buckets."""

    def bucket_count_expr(condition: str) -> str:
        return f"least(count_if({condition}), ceil(sum(IF({condition}, load, 0)) / {shingles_per_lane}))"

    bucket_counts = memberships.groupBy("leader").agg(
        expr(f"{bucket_count_expr('NOT is_united')} AS n_open_lanes"),
        expr(
            f"{bucket_count_expr('NOT is_united')} + {bucket_count_expr('is_united')} AS n_lanes"
        ),
    )
    hash_expr = "xxhash64(node, leader)"
    bucket_expr = f"IF(is_united, n_open_lanes + pmod({hash_expr}, n_lanes - n_open_lanes), pmod({hash_expr}, n_open_lanes)) AS lane"
    return (
        lookup_join(
            memberships, bucket_counts.filter("n_open_lanes > 0"), "leader"
        ).selectExpr("*", bucket_expr),
        bucket_counts,
    )


def _join_tiles(batches: arrays.Batches, threshold: JaccardThreshold) -> arrays.Batches:
    for batch in rebatch_by_key(batches, "tile"):
        offsets = arrays.lengths_to_offsets(
            np.bincount(batch["tile"].dictionary_encode().indices)
        )
        yield pa.concat_batches(
            [
                Tile(batch[start:stop]).links(threshold)
                for start, stop in zip(offsets, offsets[1:])
            ]
        )
