"""Term-at-a-time BM25 search with accumulator pruning.

The inverted index is partitioned by document. Each shard indexes a few megabytes of text, so even
the most common term's posting list is bounded by the shard's document count. Shards are never
shuffled; blocks of queries are broadcast to them along with corpus-wide term weights.

Within a shard, query terms are processed rarest first (Moffat and Zobel, 1996). Once the remaining
terms' score upper bound falls below the current k-th best score, no unseen document can enter the
top k. After that, only the remaining candidates are looked up in the long posting lists of common
terms. The ranking is exact.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    list_array,
    sizes_to_offsets,
    mark_run_starts,
    expand_groups,
)
from frostline.llm.corpus import read_table
from frostline.llm.query_blocks import SINGLE_ROW_GROUP_OPTIONS, split_by_size
from frostline.llm.terms import tokenize_terms, lookup_term_ids
from frostline.llm.texts import iter_batch_slices, encode_utf8
from frostline.sources.scratch import new_scratch_path

# ``terms`` is space-delimited. The binary columns after it are packed int32 arrays: each term's
# document frequency, then the document indices and term frequencies, both grouped by term.
_SHARD_SCHEMA = (
    "documents long, occurrences long, doc_ids array<long>, lengths array<long>, "
    "terms binary, frequencies binary, postings binary, counts binary"
)
# Number of intermediate groups per query in the two-stage top-k merge of task results.
_MERGE_LANES = 64


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so scores do not depend on summation order.

    ``k1_tenths`` controls term frequency saturation, and ``b_percent`` controls document length
    normalisation.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    @staticmethod
    def weight(doc_frequency: int, num_docs: int) -> int:
        """Return a term's inverse document frequency, scaled by 1000."""
        return math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_frequency + 1)))

    def damping(
        self, doc_lengths: np.ndarray, num_docs: int, num_tokens: int
    ) -> np.ndarray:
        """Return each document's half-saturation term frequency, scaled by 1000."""
        # Use Python integers because the product can overflow 64 bits.
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * num_docs) // num_tokens
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )

    @staticmethod
    def saturation(term_counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency factor, scaled by 1,000,000."""
        term_counts = term_counts.astype(np.int64)
        return 1_000_000_000 * term_counts // (1000 * term_counts + damping)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index stored in a ``folder`` accessible to all executors.

    Terms are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, docs: DataFrame, folder: str | None = None, shard_bytes: int = 8 << 20
    ) -> "LexicalIndex":
        """Index ``docs`` into a new folder without a shuffle; see :meth:`add`."""
        index = cls(
            docs.sparkSession,
            folder or new_scratch_path(docs.sparkSession, "lexical-index"),
        )
        _build_index_shards(docs, shard_bytes).write.options(
            **SINGLE_ROW_GROUP_OPTIONS
        ).parquet(index.folder)
        return index

    def add(self, docs: DataFrame, shard_bytes: int = 8 << 20) -> None:
        """Append rows of ``doc_id`` and ``text`` to the index. Other columns are ignored.

        Every row with a term is a document, even if its id is null or duplicated. Null and empty
        texts are ignored. A text is never split and needs about 15 times its size in task memory.
        """
        writer = _build_index_shards(docs, shard_bytes).write.options(
            **SINGLE_ROW_GROUP_OPTIONS
        )
        writer.mode("append").parquet(self.folder)

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        scoring: Bm25 = Bm25(),
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Find the top ``k`` documents scoring above 0 for each query (``item_id``, ``text``).

        Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. Ties are broken by
        ascending ``doc_id``, nulls last. Query terms are deduplicated. Rows with the same
        ``item_id``, including null, form one query. A query without terms or an empty index gives
        no results. The index is scanned once per ``block_bytes`` of queries.
        """
        if k < 1:
            raise ValueError("a search returns one document at least")
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(self.folder)
        corpus_stats = tuple(
            shards.agg(F.sum("documents"), F.sum("occurrences")).fillna(0).first()
        )
        distinct_queries = queries.select(
            "item_id", encode_utf8(F.col("text")).alias("text")
        ).distinct()
        results_path = new_scratch_path(self.spark, "search-results")
        for query_block in split_by_size(
            distinct_queries, "item_id", F.length("text"), block_bytes
        ):
            hits = _search_block(shards, query_block, k, scoring, corpus_stats)
            salted_hits = hits.withColumn("lane", F.spark_partition_id() % _MERGE_LANES)
            top_hits = _select_top_k(
                _select_top_k(salted_hits, k, "item_id", "lane"), k, "item_id"
            )
            top_hits = top_hits.select("item_id", "rank", "doc_id", "score")
            top_hits.write.mode("append").parquet(results_path)
        return self.spark.read.schema(top_hits.schema).parquet(results_path)


def _build_index_shards(docs: DataFrame, shard_bytes: int) -> DataFrame:
    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], shard_bytes):
                yield from _build_inverted_index(batch[row_slice].sort_by("doc_id"))

    encoded_docs = docs.select(
        F.col("doc_id").cast("long"), encode_utf8(F.col("text")).alias("text")
    )
    return encoded_docs.mapInArrow(index_partition, _SHARD_SCHEMA)


def _build_inverted_index(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield one index shard for the batch, or nothing if it contains no terms."""
    words, terms = tokenize_terms(batch["text"].cast("binary"))
    if not len(terms):
        return
    terms = pc.dictionary_encode(terms)
    term_doc_pairs = terms.indices.to_numpy().astype(np.int64) << 32
    term_doc_pairs |= np.repeat(np.arange(len(batch)), words.counts)
    term_doc_pairs.sort()
    run_starts = np.flatnonzero(mark_run_starts(term_doc_pairs))
    vocabulary = list_array(terms.dictionary, np.array([0, len(terms.dictionary)]))
    int_columns = {
        "frequencies": np.bincount(term_doc_pairs[run_starts] >> 32),
        "postings": term_doc_pairs[run_starts] & 0xFFFFFFFF,
        "counts": np.diff(run_starts, append=len(term_doc_pairs)),
    }
    yield pa.record_batch(
        {
            "documents": [np.count_nonzero(words.counts)],
            "occurrences": [len(term_doc_pairs)],
            "doc_ids": list_array(batch["doc_id"], np.array([0, len(batch)])),
            "lengths": [words.counts],
            "terms": pc.binary_join(vocabulary, b" "),
        }
        | {
            name: [values.astype("<i4").tobytes()]
            for name, values in int_columns.items()
        }
    )


def _select_top_k(hits: DataFrame, k: int, *partition_cols: str) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_block(
    shards: DataFrame,
    query_block: DataFrame,
    k: int,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
) -> DataFrame:
    """Return candidates that include each task's top ``k`` documents for each query in the block."""
    queries = query_block.toArrow()
    words, terms = tokenize_terms(queries["text"].combine_chunks().cast("binary"))
    terms = pc.dictionary_encode(terms)
    encoded_ids = pc.dictionary_encode(
        queries["item_id"].combine_chunks(), null_encoding="encode"
    )
    doc_frequencies = _compute_document_frequencies(shards, terms.dictionary)
    weights = np.array(
        [scoring.weight(int(count), corpus_stats[0]) for count in doc_frequencies],
        np.int64,
    )

    query_ids = np.repeat(encoded_ids.indices.to_numpy(), words.counts)
    term_ids = terms.indices.to_numpy()
    order = np.lexsort((term_ids, doc_frequencies[term_ids], query_ids))
    order = order[
        mark_run_starts(query_ids[order], term_ids[order])
        & (weights[term_ids[order]] > 0)
    ]
    split_points = np.searchsorted(
        query_ids[order], np.arange(1, len(encoded_ids.dictionary))
    )
    broadcast_queries = shards.sparkSession.sparkContext.broadcast(
        (
            encoded_ids.dictionary,
            terms.dictionary,
            weights,
            np.split(term_ids[order], split_points),
        )
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, vocabulary, weights, terms_by_query = broadcast_queries.value
        # Each query's top scores in this task, ascending. The lowest is the next shard's threshold.
        top_scores_by_query = np.zeros((len(item_ids), k), np.int64)
        for shard in _iter_shards(batches):
            posting_lists = _build_posting_lists(
                shard, vocabulary, weights, scoring, corpus_stats
            )
            hits = []
            for query_terms, top_scores in zip(terms_by_query, top_scores_by_query):
                query_postings = [
                    posting_lists[term_id]
                    for term_id in query_terms.tolist()
                    if term_id in posting_lists
                ]
                doc_indices, scores = find_top_documents(
                    query_postings, len(shard["doc_ids"]), k, int(top_scores[0])
                )
                top_scores[:] = np.sort(np.concatenate([top_scores, scores]))[-k:]
                hits.append((doc_indices, scores))
            if hits:
                doc_indices, scores = map(np.concatenate, zip(*hits))
                hit_item_ids = item_ids.take(
                    expand_groups(np.array([len(indices) for indices, _ in hits]))[0]
                )
                doc_ids = shard["doc_ids"].values.take(doc_indices)
                yield pa.record_batch(
                    {"item_id": hit_item_ids, "doc_id": doc_ids, "score": scores}
                )

    id_type = query_block.schema["item_id"].dataType.simpleString()
    return shards.mapInArrow(
        search_partition, f"item_id {id_type}, doc_id long, score long"
    )


def _compute_document_frequencies(
    shards: DataFrame, vocabulary: pa.Array
) -> np.ndarray:
    """Return each term's document frequency across all shards, reading only term dictionaries."""
    broadcast_vocabulary = shards.sparkSession.sparkContext.broadcast(vocabulary)

    def sum_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(broadcast_vocabulary.value), np.int64)
        for shard in _iter_shards(batches):
            term_ids, _, sizes = _look_up_terms(shard, broadcast_vocabulary.value)
            sums[term_ids] += sizes
        yield pa.record_batch(
            {"term": np.flatnonzero(sums), "documents": sums[sums > 0]}
        )

    partial_counts = shards.select("terms", "frequencies").mapInArrow(
        sum_frequencies, "term long, documents long"
    )
    term_ids, counts = (
        partial_counts.groupBy("term").agg(F.sum("documents")).toArrow().columns
    )
    doc_frequencies = np.zeros(len(vocabulary), np.int64)
    doc_frequencies[term_ids.to_numpy()] = counts.to_numpy()
    return doc_frequencies


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _unpack_int32(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<i4")


def _look_up_terms(
    shard: pa.StructScalar, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the id, posting list offset and list length of each vocabulary term in the shard."""
    term_ids = lookup_term_ids(
        vocabulary, pc.split_pattern(shard["terms"].cast("binary"), b" ").values
    )
    sizes = _unpack_int32(shard["frequencies"])
    matched = np.flatnonzero(term_ids >= 0)
    return term_ids[matched], sizes_to_offsets(sizes)[matched], sizes[matched]


class PostingList(NamedTuple):
    """A term's ascending document indices, its score contribution to each, and their maximum."""

    documents: np.ndarray
    gains: np.ndarray
    bound: int


def _build_posting_lists(
    shard: pa.StructScalar,
    vocabulary: pa.Array,
    weights: np.ndarray,
    scoring: Bm25,
    corpus_stats: tuple[int, int],
) -> dict[int, PostingList]:
    """Build a shard's posting lists for a query block's terms, scored once for all its queries."""
    term_ids, starts, sizes = _look_up_terms(shard, vocabulary)
    term_indices, positions = expand_groups(sizes)
    doc_indices, term_counts = (
        _unpack_int32(shard[c])[starts[term_indices] + positions]
        for c in ("postings", "counts")
    )
    damping = scoring.damping(shard["lengths"].values.to_numpy(), *corpus_stats)
    term_scores = weights[term_ids][term_indices] * scoring.saturation(
        term_counts, damping[doc_indices]
    )
    offsets = sizes_to_offsets(sizes)
    upper_bounds = np.maximum.reduceat(term_scores, offsets[:-1])
    columns = (
        column.tolist()
        for column in (term_ids, offsets[:-1], offsets[1:], upper_bounds)
    )
    return {
        term_id: PostingList(
            doc_indices[start:end], term_scores[start:end], upper_bound
        )
        for term_id, start, end, upper_bound in zip(*columns)
    }


def find_top_documents(
    posting_lists: Sequence[PostingList], num_docs: int, k: int, threshold: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scores of the top ``k`` documents with a positive score of at least
    ``threshold``. ``posting_lists`` must be ordered rarest term first. Ties go to the lower index.
    """
    scores = np.zeros(num_docs, np.int64)
    threshold = max(threshold, 1)
    remaining_bound = total_bound = sum(postings.bound for postings in posting_lists)
    num_processed = 0
    # Accumulate every posting while an unseen document could still tie with the k-th best score.
    while remaining_bound >= threshold:
        doc_indices, term_scores, upper_bound = posting_lists[num_processed]
        scores[doc_indices] += term_scores
        remaining_bound = remaining_bound - upper_bound
        num_processed = num_processed + 1
        if num_docs >= k and total_bound - remaining_bound > remaining_bound:
            threshold = max(threshold, int(np.partition(scores, -k)[-k]))

    candidates = np.flatnonzero(scores + remaining_bound >= threshold)
    scores = scores[candidates]
    for doc_indices, term_scores, upper_bound in posting_lists[num_processed:]:
        if not len(candidates):
            break
        positions = np.searchsorted(doc_indices[:-1], candidates)
        scores += term_scores[positions] * (doc_indices[positions] == candidates)
        remaining_bound -= upper_bound
        can_qualify = scores + remaining_bound >= threshold
        candidates = candidates[can_qualify]
        scores = scores[can_qualify]
    top_indices = np.argsort(-scores, kind="stable")[:k]
    return candidates[top_indices], scores[top_indices]


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 matching documents for each ``benchmark`` item."""
    index = LexicalIndex.build(read_table(spark, data_dir, "documents"))
    return index.search(read_table(spark, data_dir, "benchmark"))
