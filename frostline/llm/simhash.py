"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and a pigeonring filter.

Each fingerprint is split into ``max_distance + 1`` segments arranged in a ring. By the pigeonring
principle (Qin and Xiao, 2018), two fingerprints within that Hamming distance have a starting
segment from which every chain of consecutive segments stays within its share of the distance:
the first segment matches exactly, the first two differ in at most one bit, and so on.

The leading segments of the chain become shuffle keys, so fingerprints are only compared if they
may satisfy those constraints. The remaining segments prune the candidate pairs before the full
Hamming distance check. There are no false negatives. Identical fingerprints are a single node
throughout, and each task emits a spanning forest instead of all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.arrays import sizes_to_offsets, expand_groups
from frostline.llm.corpus import read_table
from frostline.llm.texts import Words, is_whitespace, lower_ascii, map_texts
from frostline.operators.components import connected_components
from frostline.operators.joins import join_lookup
from frostline.sources.scratch import materialize, temporary_tables

HASH_SEED = 42
# Segments are added to the shuffle keys until the expected fingerprints per bucket is at most this.
_EXPECTED_BUCKET_SIZE = 32
_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text's word shingles, as a signed integer.

    ASCII letters are lowercased. A bit is set if it is set in the XXH64 of over half the shingles,
    duplicates included. A text with fewer than ``shingle_words`` words is a single shingle, and a
    text that is null or has no words hashes to 0.
    """
    return map_texts(
        lambda texts: _compute_fingerprints(texts, shingle_words), text, "long"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, the ``fingerprint`` of its ``text``, and ``component_id``: the
    minimum id in its connected component, where edges join fingerprints within ``max_distance``.

    Texts without words are matched like any others. Rows that share an id are connected only if
    their texts are. Rows with null ids are clustered too, but ``component_id`` is only null if all
    ids in the component are. Other columns are ignored. ``tile_size`` bounds task memory and does
    not affect the result. Empty input gives empty output. Very long texts are hashed in full,
    which takes tens of times their size in task memory.
    """
    fingerprints = _materialize_fingerprints(docs, shingle_words, F.col("doc_id"))
    clusters = _cluster_fingerprints(
        fingerprints, F.col("doc_id"), max_distance, tile_size
    )
    return join_lookup(fingerprints, clusters, ["fingerprint"]).select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, tile_size: int = 512
) -> DataFrame:
    """Deduplicate to one row per cluster found by ``group_near_duplicates``.

    The row with the smallest id is kept, with nulls ordered last. Exact duplicate rows collapse
    to one. All columns are preserved, regardless of their names.
    """
    row_key = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64("text"))
    row_key = row_key.cast("struct<no_id: boolean, doc_id: long, text_hash: long>")
    row_key = row_key.alias("identity")
    fingerprints = _materialize_fingerprints(docs, shingle_words, row_key)
    clusters = _cluster_fingerprints(
        fingerprints, F.col("identity"), max_distance, tile_size
    )
    canonical_keys = clusters.filter("fingerprint = root").select(
        F.col("least").alias("identity")
    )
    # Spark drops duplicate rows map-side before the shuffle for this window.
    row_num = F.row_number().over(Window.partitionBy("identity").orderBy("identity"))
    keyed_docs = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = keyed_docs.withColumn("copy", row_num).filter("copy = 1")
    return deduplicated.join(canonical_keys, "identity", "left_semi").select("row.*")


def _materialize_fingerprints(
    docs: DataFrame, shingle_words: int, id_col: Column
) -> DataFrame:
    fingerprint = compute_simhash(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(docs.select(id_col, fingerprint), "fingerprints")


def _cluster_fingerprints(
    df: DataFrame, id_col: Column, max_distance: int, tile_size: int
) -> DataFrame:
    """Map each ``fingerprint`` to its cluster's ``root`` fingerprint and minimum id (``least``)."""
    with temporary_tables() as persist:
        nodes = materialize(
            df.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "nodes"
        )
        edges = link_fingerprints(nodes.select("fingerprint"), max_distance, tile_size)
        roots = connected_components(edges, []).withColumnRenamed("node", "fingerprint")
        connected = materialize(nodes.join(roots, "fingerprint"), "linked")
        min_ids = connected.groupBy("root").agg(F.min("least").alias("least"))
        clustered = join_lookup(connected.drop("least"), min_ids, ["root"])
        singletons = nodes.join(roots, "fingerprint", "left_anti")
        return persist(
            clustered.unionByName(singletons.withColumn("root", F.col("fingerprint"))),
            "groups",
        )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(texts)
    # Normalize to one space after each word so that every shingle is a slice of the same buffer.
    spaces = is_whitespace(words.data)
    normalized = np.where(spaces, np.uint8(32), lower_ascii(words.data))
    spaces[words.ends] = False
    normalized, word_starts = normalized[~spaces].tobytes(), sizes_to_offsets(
        words.ends - words.starts + 1
    )

    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    doc_idx, shingle_idx = expand_groups(n_shingles)
    first_word = words.offsets[doc_idx] + shingle_idx
    starts = word_starts[first_word]
    ends = word_starts[first_word + widths[doc_idx]] - 1
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for batch_start in range(0, len(doc_idx), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        shingles = [
            normalized[a:b]
            for a, b in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        batch_docs, offsets = np.unique(doc_idx[batch], return_index=True)
        # Pack four 16-bit counters into each 64-bit sum.
        for shift in range(16):
            lanes = hashes >> np.uint64(shift) & np.uint64(0x0001000100010001)
            bit_counts[batch_docs, shift::16] += (
                np.add.reduceat(lanes, offsets).view("<u2").reshape(-1, 4)
            )
    majority = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority.view("<i8").reshape(-1))


@dataclass(frozen=True)
class SegmentRing:
    """Pigeonring segments for a Hamming distance. Each segment is two bit masks, one per half."""

    max_distance: int

    def chain(self, start: int) -> list[tuple[int, int]]:
        """Return all segments in ring order, beginning at index ``start``."""
        n_segments = self.max_distance + 1
        bounds = [64 * half // (2 * n_segments) for half in range(2 * n_segments + 1)]
        halves = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
        segments = list(zip(halves[0::2], halves[1::2]))
        return segments[start:] + segments[:start]

    def budget(self, chain_length: int) -> int:
        """Return how many bits may differ in a chain: its proportional share of the distance."""
        return chain_length * self.max_distance // (self.max_distance + 1)

    def key_masks(self, chain_length: int) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` pairs such that two fingerprints within budget for the first
        ``chain_length`` segments from ``start`` are equal under at least one of its masks.

        After the first segment, every prefix of such a chain has at least as many matching halves
        as segments. The masks enumerate all ways to select exactly that many halves.
        """
        masks = []
        for start in range(self.max_distance + 1):
            first, *rest = self.chain(start)[:chain_length]
            halves = [half for segment in rest for half in segment]
            for selected in combinations(range(len(halves)), len(rest)):
                if all(half <= 2 * i + 1 for i, half in enumerate(selected)):
                    masks.append(
                        (start, sum(first) + sum(halves[half] for half in selected))
                    )
        return masks

    def links_for(self, n_fingerprints: int) -> int:
        """Return the shuffle key chain length that keeps buckets small for ``n_fingerprints``."""
        chain_length = 1
        n_segments = self.max_distance + 1
        while chain_length < min(n_segments, 5):
            key_bits = 32 * (chain_length + 1) / n_segments
            if n_fingerprints <= _EXPECTED_BUCKET_SIZE * 2**key_bits:
                break
            chain_length += 1
        return chain_length


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int,
    tile_size: int,
    key_chain_length: int | None = None,
) -> DataFrame:
    """Return ``(node, neighbour)`` edges over the distinct ``fingerprint`` values, with the same
    connected components as the graph of all pairs within ``max_distance``.

    Buckets larger than ``tile_size`` are split into tiles, and each pair of tiles is compared once.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    ring = SegmentRing(max_distance)
    keys = [
        F.struct(
            F.lit(start).alias("start"),
            F.xxhash64(
                F.lit(mask - 2**63),
                F.col("fingerprint").bitwiseAND(_to_signed_long(mask)),
            ).alias("key"),
        )
        for start, mask in ring.key_masks(
            key_chain_length or ring.links_for(nodes.count())
        )
    ]
    keyed = nodes.select("fingerprint", F.inline(F.array(*keys)))
    tile_counts = keyed.groupBy("start", "key").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    skewed_keys = materialize(tile_counts.filter("parts > 1"), "crowded")

    n_tiles = F.coalesce("parts", F.lit(1))
    tile_id = F.pmod(F.xxhash64("fingerprint"), n_tiles)
    other_tile_id = F.col("other")
    buckets = (
        join_lookup(keyed, skewed_keys, ["start", "key"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .groupBy(
            "start",
            "key",
            F.least(tile_id, other_tile_id),
            F.greatest(tile_id, other_tile_id),
        )
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
        .select("start", "members")
    )

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(max_distance + 1):
                members = batch["members"].filter(pc.equal(batch["start"], start))
                yield _build_spanning_forest(members, ring, start)

    return buckets.mapInArrow(build_edges, "node long, neighbour long")


def _to_signed_long(mask: int) -> Column:
    return F.lit(mask - 2**64 if mask >= 2**63 else mask).cast("long")


def _build_spanning_forest(
    buckets: pa.Array, ring: SegmentRing, start: int
) -> pa.RecordBatch:
    """Compare fingerprints pairwise within each bucket, one list offset at a time, and return an
    edge from each non-root fingerprint to its union-find root."""
    values = buckets.flatten().to_numpy()
    sizes = pc.list_value_length(buckets).to_numpy()
    bucket_idx, position = expand_groups(sizes)
    n_following = sizes[bucket_idx] - 1 - position
    bits = values.view(np.uint64)
    segment_masks = [np.uint64(sum(segment)) for segment in ring.chain(start)]
    root = np.arange(len(values))
    left = np.arange(len(values))
    for offset in range(1, sizes.max(initial=0)):
        left = left[n_following[left] >= offset]
        candidates = left
        diff_bits = bits[left] ^ bits[left + offset]
        prefix_mask = segment_masks[0]
        for chain_length, segment_mask in enumerate(segment_masks[1:-1], start=2):
            prefix_mask |= segment_mask
            within_budget = np.bitwise_count(diff_bits & prefix_mask) <= ring.budget(
                chain_length
            )
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
        matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
        root = _union_trees(root, matches, matches + offset)
    non_roots = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {"node": values[non_roots], "neighbour": values[root[non_roots]]}
    )


def _union_trees(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the trees of each node pair in a union-find forest with full path compression."""
    while len(left):
        disjoint = root[left] != root[right]
        left, right = left[disjoint], right[disjoint]
        if len(left):
            root_pairs = root[left], root[right]
            np.minimum.at(root, np.maximum(*root_pairs), np.minimum(*root_pairs))
            while not np.array_equal(root, grandparent := root[root]):
                root = grandparent
    return root


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded fingerprint and near-duplicate cluster."""
    clusters = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
