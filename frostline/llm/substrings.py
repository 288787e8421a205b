"""Exact substring deduplication by suffix sorting: removes passages found in an earlier document.

A suffix array of the whole corpus does not fit on one machine, so it is built in buckets. Each
window is bucketed by its minimizer, the smallest hash among its byte n-grams. Identical windows
share a minimizer. Adjacent windows usually do too, so they are shuffled together as one snippet.

1. Count the minimizers across all blocks. Buckets with a single snippet need no sorting.
2. Shuffle the remaining snippets into shards and order their suffixes with deep-shallow sorting.
   A run of suffixes whose longest common prefix (LCP) reaches the window length is owned by its
   smallest document id.
3. Each block receives the set of its windows that another document owns, and removes them.

Hashes are only used to partition the snippets. Every match is made by comparing bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    unpack_binary_array,
    sliding_uint64_view,
    sum_by_group,
    min_by_group,
    merge_spans,
    factorize,
    sizes_to_offsets,
    mark_run_starts,
    mix64,
    span_list_array,
    expand_groups,
)
from frostline.llm.blocks import (
    BLOCK_BYTES,
    Arrays,
    Blocks,
    LookupRequest,
    BlockCoroutine,
    add_up,
    integers,
)
from frostline.llm.corpus import read_table
from frostline.llm.deep_shallow import sort_suffixes
from frostline.llm.texts import encode_utf8

_WINDOWS_PER_SNIPPET = 27
_CACHE_CHUNK_SIZE = 1 << 15
_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_bucket: int = 10_000,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` bytes that also occurs
    in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    byte offsets, and the ``kept`` bytes, which may contain partial characters. Matches never cross
    document boundaries and are evaluated against the original input. A null text is treated as
    empty, and a null id as the largest id. Repeats within one text, or between rows with the same
    id, are not removed. Other columns are ignored, and empty input returns no rows. Each task
    holds at least one whole text in memory, plus up to 100 times its size in working memory.

    To limit skew, buckets with more than ``hot_bucket`` snippets are split by the hash of each
    whole window. Neither ``hot_bucket`` nor ``block_bytes`` affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    deduplicator = _Deduplicator(min_bytes, hot_bucket)
    input_df = docs.select(
        F.col("doc_id").cast("long"), encode_utf8(F.col("text")).alias("text")
    )
    return (
        Blocks.store(input_df, _encode_block, block_bytes)
        .ask(deduplicator.dialogue, {"weights": int}, add_up)
        .ask(
            deduplicator.dialogue,
            {"snippets": bytes, "owners": int},
            deduplicator.find_earlier,
        )
        .conclude(deduplicator.dialogue, _RESULT_SCHEMA)
    )


def _encode_block(rows: pa.RecordBatch) -> tuple[Arrays, int]:
    data, offsets = unpack_binary_array(rows["text"].cast(pa.binary()))
    return {
        "data": data,
        "offsets": offsets,
        "ids": rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(),
        "no_id": rows["doc_id"].is_null().to_numpy(zero_copy_only=False),
    }, 0


@dataclass(frozen=True)
class _Deduplicator:
    """Finds and removes duplicate windows of ``length`` bytes.

    A snippet is a fixed-width row of bytes: the text of its windows, zero padding, and the window
    count. A subset of its windows is stored as a bitmask."""

    length: int
    hot_bucket: int

    @property
    def reach(self) -> int:
        """The maximum number of windows that can share one occurrence of a minimizer."""
        return min(_WINDOWS_PER_SNIPPET, self.length - 7)

    @property
    def width(self) -> int:
        """The snippet size in bytes, rounded up to a multiple of 8."""
        return -(-(self.length + self.reach) // 8) * 8

    def dialogue(self, block: Arrays) -> BlockCoroutine:
        """Process one block: look up bucket sizes, look up duplicate windows, and remove them."""
        data = np.r_[block["data"], np.zeros(self.width, np.uint8)]
        offsets = block["offsets"]
        starts, counts, minimizers = self._runs(data, offsets)
        bucket, first = factorize(minimizers)
        (sizes,) = yield [
            LookupRequest(minimizers[first], lambda: {"weights": np.bincount(bucket)})
        ]

        shared = np.flatnonzero(sizes[bucket] > 1)
        is_hot = sizes[bucket[shared]] > self.hot_bucket
        starts = starts[shared]
        counts = counts[shared]
        minimizers = minimizers[shared]
        doc_ids = block["ids"][np.searchsorted(offsets, starts, side="right") - 1]
        # Deduplicate snippets locally: only the copy with the smallest id needs a lookup.
        codes, first = factorize(self._snippets(data, starts, counts))
        min_ids = min_by_group(codes, doc_ids, len(first))
        lookup_codes, shift = expand_groups(np.where(is_hot[first], counts[first], 1))
        run = first[lookup_codes]
        is_split = is_hot[run]
        snippets = self._snippets(
            data, starts[run] + shift, np.where(is_split, 1, counts[run])
        )
        keys = minimizers[run]
        keys[is_split] = _hash_rows(snippets[is_split])
        (matches,) = yield [
            LookupRequest(
                keys, lambda: {"snippets": snippets, "owners": min_ids[lookup_codes]}
            )
        ]

        dup_masks = np.zeros(len(first), np.int64)
        np.bitwise_or.at(dup_masks, lookup_codes, matches << shift)
        dup_masks = np.where(
            doc_ids > min_ids[codes], (1 << counts) - 1, dup_masks[codes]
        )
        return self._cut(block, starts, dup_masks)

    def find_earlier(
        self, keys: np.ndarray, snippets: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """For each snippet in a shard, return a bitmask of the windows that also occur in a
        document with a smaller id."""
        snippets = snippets.reshape(-1, self.width)
        doc_ids = integers(owners)
        counts = snippets[:, -1].astype(np.int64)
        codes, first = factorize(snippets)
        min_ids = min_by_group(codes, doc_ids, len(first))
        bucket, _ = factorize(keys[first])
        candidates = np.flatnonzero(np.bincount(bucket)[bucket] > 1)
        candidates = candidates[np.argsort(bucket[candidates], kind="stable")]

        text = np.r_[snippets[first[candidates]].reshape(-1), np.zeros(8, np.uint8)]
        row, window = expand_groups(counts[first[candidates]])
        order, is_run_start = sort_suffixes(
            text, row * self.width + window, bucket[candidates][row], self.length
        )
        suffix_codes = candidates[row[order]]
        window = window[order]
        suffix_doc_ids = min_ids[suffix_codes]
        interval = np.cumsum(is_run_start) - 1
        is_duplicate = (
            suffix_doc_ids
            > min_by_group(interval, suffix_doc_ids, len(order))[interval]
        )
        dup_masks = np.zeros(len(first), np.int64)
        np.bitwise_or.at(
            dup_masks, suffix_codes[is_duplicate], 1 << window[is_duplicate]
        )
        return (
            np.where(doc_ids > min_ids[codes], (1 << counts) - 1, dup_masks[codes]),
            0,
        )

    def _runs(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Group each text's consecutive windows by minimizer, and return the start, window count
        and minimizer of each run."""
        stops = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        lengths = np.column_stack([stops - offsets[:-1], offsets[1:] - stops]).reshape(
            -1
        )
        is_window = np.repeat(np.tile([True, False], len(stops)), lengths)
        chunks = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
        ]
        for begin in range(0, len(is_window), _CACHE_CHUNK_SIZE):
            valid = is_window[begin : begin + _CACHE_CHUNK_SIZE]
            hashes = self._minimizers(
                data[begin : begin + len(valid) + self.length - 1]
            )
            starts = np.flatnonzero(mark_run_starts(hashes, valid))
            counts = np.diff(starts, append=len(valid))
            run_mask = valid[starts]
            chunks.append(
                (begin + starts[run_mask], counts[run_mask], hashes[starts[run_mask]])
            )
        starts, counts, minimizers = map(np.concatenate, zip(*chunks))
        # Split runs of more than ``reach`` windows, which only occur in periodic text.
        run, split_idx = expand_groups(-(-counts // self.reach))
        shift = split_idx * self.reach
        return (
            starts[run] + shift,
            np.minimum(counts[run] - shift, self.reach),
            minimizers[run],
        )

    def _minimizers(self, data: np.ndarray) -> np.ndarray:
        """Compute the minimizer of every window in ``data``."""
        ngram_size = self.length - self.reach + 1
        word_hashes = mix64(sliding_uint64_view(data))
        n_ngrams = len(data) - ngram_size + 1
        hashes = word_hashes[ngram_size - 8 :].copy()
        for shift in range(0, ngram_size - 8, 8):
            hashes *= GOLDEN_RATIO_64
            hashes += word_hashes[shift : shift + n_ngrams]
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        return hashes

    def _snippets(
        self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        byte_masks = (
            np.arange(self.width) < np.arange(self.reach + 1)[:, None] + self.length - 1
        )
        snippets = sliding_window_view(data, self.width)[starts]
        snippets *= byte_masks.view(np.uint8)[counts]
        snippets[:, -1] = counts
        return snippets

    def _cut(
        self, block: Arrays, starts: np.ndarray, dup_masks: np.ndarray
    ) -> pa.Table:
        """Return the block's documents with duplicate windows removed. ``dup_masks`` flags those
        windows for the snippets at ``starts``."""
        data, offsets = block["data"], block["offsets"]
        starts, dup_masks = starts[dup_masks > 0], dup_masks[dup_masks > 0]
        # A snippet's windows overlap, so its first and last duplicates bound the span to remove.
        low_bit, high_bit = (
            np.frexp(bits)[1] - 1 for bits in (dup_masks & -dup_masks, dup_masks)
        )
        # A gap of one byte per document keeps spans from merging across documents.
        doc = np.searchsorted(offsets, starts, side="right") - 1
        begins, ends = merge_spans(
            starts + low_bit + doc, starts + high_bit + self.length + doc
        )
        padded = offsets + np.arange(len(offsets))
        doc = np.searchsorted(padded, begins, side="right") - 1
        span_offsets = np.searchsorted(doc, np.arange(len(offsets)))

        boundaries = np.r_[
            0, np.column_stack([begins - doc, ends - doc]).reshape(-1), len(data)
        ]
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        kept_sizes = np.diff(offsets) - sum_by_group(ends - begins, span_offsets)
        return pa.table(
            {
                "doc_id": pa.array(block["ids"], mask=block["no_id"]),
                "n_bytes": np.diff(offsets),
                "spans": span_list_array(
                    begins - padded[doc], ends - padded[doc], span_offsets
                ),
                "kept": binary_array(data[keep_mask], sizes_to_offsets(kept_sizes)),
            }
        )


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for word in rows.view(np.uint64).T:
        hashes = mix64(hashes ^ word)
    return hashes


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and return each document's
    removal statistics and a checksum of its remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
