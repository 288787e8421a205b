"""Packs documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are grouped into
pools of bounded size and packed longest first. Short pieces are ordered by source instead, so that
many small sources do not exhaust a sequence's slots. Each pool's sequences are then shuffled so
that copies of a piece do not end up in adjacent sequences.

Both packing functions return one row per piece, ordered within each sequence: ``sequence_id``,
``offset`` in the sequence, ``doc_id``, ``source``, ``cluster``, ``piece`` (its index in the
document), ``n_tokens`` and the content. Tokens are the ``ids`` from a ``Vocabulary`` or, without
one, the words of ``text``, plus one end token. Concatenating a document's pieces in order
reconstructs it.

``cluster`` is the integer id of a row's duplicate cluster, or null if it has none. By default,
identical texts form a cluster. A null text is treated as empty and takes one token. A null source
is treated as a separate source, null ids stay null, and duplicate rows are all packed. Other
columns are ignored, and empty input returns no rows. A task needs memory for at least one full
text, plus about ten times its size in overhead.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    binary_array,
    list_array,
    sizes_to_offsets,
    mark_run_starts,
    expand_groups,
)
from frostline.llm.best_fit import PackingRules, pack_best_fit
from frostline.llm.corpus import read_table
from frostline.llm.texts import SLICE_BYTES, Words, iter_batch_slices, encode_utf8
from frostline.llm.tokenizer import Encoder
from frostline.operators.joins import join_lookup
from frostline.sources.scratch import materialize, get_shuffle_partitions

_PIECE_SCHEMA = "doc_id long, source string, cluster long, piece int, n_tokens int"
_PLACEMENT_SCHEMA = "sequence_id long, offset int"
_POOL_BYTES = 24 << 20
# Tasks that pack in place also hold their input and possibly a tokenizer, so use smaller pools.
_RUN_BYTES = 8 << 20
# Sources are assigned to pools in chunks; this many chunks fill one pool.
_CHUNKS_PER_POOL = 32
_SHORT_FRACTION = 1 / 8
_TIE_BREAK_COLUMNS = ("doc_id", "piece", "cluster", "text")

_Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` library file and the end-of-document token id. The file only needs to be
    readable from the driver."""

    tokenizer_file: str
    end_id: int


def pack_documents(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    cluster: Column | None = None,
    with_text: bool = True,
    pool_size: int = 8192,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Pack unordered rows, with the same result for any partitioning. See the module docstring.

    Pieces from a small source stay in one pool so that they can share sequences. Pieces from large
    sources and duplicate rows are spread evenly across pools. Content is shuffled and returned only
    if ``with_text`` is true.
    """
    input_df = _select_input_columns(docs, cluster, vocabulary)
    source_key = F.struct("source")
    load = F.greatest(F.count("*") / pool_size, F.sum(F.length("text")) / _POOL_BYTES)
    sources = materialize(
        input_df.groupBy(source_key.alias("key")).agg(load.alias("load")), "sources"
    )
    num_pools = int(sources.agg(F.sum("load")).first()[0] or 0) + 1
    sources = sources.select(
        "key", F.ceil(F.col("load") * _CHUNKS_PER_POOL).alias("lumps")
    )

    split_texts, content_schema = _make_text_splitter(
        docs.sparkSession, rules.capacity, vocabulary, with_text
    )
    pieces = input_df.mapInArrow(split_texts, _PIECE_SCHEMA + content_schema)
    num_copies = F.col("count")
    num_chunks = F.col("lumps")
    copy_index = F.col("copy")
    chunk_index = (
        F.pmod(F.xxhash64("doc_id", "cluster", "piece"), num_chunks) + copy_index
    ) % num_chunks
    pooled_pieces = (
        join_lookup(
            _count_piece_copies(pieces).withColumn("key", source_key), sources, ["key"]
        )
        .withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.least(num_copies, num_chunks) - 1))
        )
        .select(
            *pieces.columns,
            F.ceil((num_copies - copy_index) / num_chunks).alias("copies"),
            ((F.pmod(F.xxhash64("source"), F.lit(num_pools)) + chunk_index) % num_pools)
            .cast("int")
            .alias("pool"),
        )
    )

    def pack_group(group: pa.Table) -> pa.Table:
        row_indices = expand_groups(group["copies"].to_numpy())[0]
        pool = group.drop_columns(["copies", "pool"]).take(row_indices)
        return _pack_pool(pool, rules, first_id=group["pool"][0].as_py() << 32)

    partitioned = pooled_pieces.repartitionById(
        min(num_pools, get_shuffle_partitions(docs.sparkSession)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(
        pack_group, f"{_PLACEMENT_SCHEMA}, {_PIECE_SCHEMA}{content_schema}"
    )


def pack_shards(
    docs: DataFrame,
    rules: PackingRules = PackingRules(),
    cluster: Column | None = None,
    shard: Column | None = None,
    pool_size: int = 8192,
    vocabulary: Vocabulary | None = None,
) -> DataFrame:
    """Pack already mixed rows within their partitions, in input order. See the module docstring.

    Each pool is a run of consecutive rows with the same ``shard``, which is included in the output.
    It defaults to the input file number, falling back to the partition id. No shuffle is needed.
    """
    shard = _file_number(docs) if shard is None else shard
    input_df = _select_input_columns(
        docs,
        cluster,
        vocabulary,
        F.coalesce(shard.cast("int"), F.lit(0)).alias("shard"),
    )
    split_texts, content_schema = _make_text_splitter(
        docs.sparkSession, rules.capacity, vocabulary, with_content=True
    )

    def pack_partition(batches: _Batches) -> _Batches:
        next_id = TaskContext.get().partitionId() << 32
        for pool in _iter_consecutive_pools(split_texts(batches), pool_size):
            packed = _pack_pool(pool.drop_columns("shard"), rules, next_id)
            next_id = packed["sequence_id"][-1].as_py() + 1
            yield from packed.append_column("shard", pool["shard"]).to_batches(1024)

    return input_df.mapInArrow(
        pack_partition,
        f"{_PLACEMENT_SCHEMA}, {_PIECE_SCHEMA}{content_schema}, shard int",
    )


def _select_input_columns(
    docs: DataFrame,
    cluster: Column | None,
    vocabulary: Vocabulary | None,
    *extra_cols: Column,
) -> DataFrame:
    text = encode_utf8(F.make_valid_utf8("text") if vocabulary else F.col("text"))
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        (F.xxhash64(text) if cluster is None else cluster.cast("long")).alias(
            "cluster"
        ),
        text.alias("text"),
        *extra_cols,
    )


def _count_piece_copies(pieces: DataFrame) -> DataFrame:
    """Deduplicate pieces and add a ``count``, so that each copy can be given its own index."""
    return materialize(pieces.groupBy(*pieces.columns).count(), "pieces")


def _file_number(docs: DataFrame) -> Column:
    try:
        file_name = docs.metadataColumn("_metadata")["file_name"]
    except AnalysisException:
        return F.spark_partition_id()
    return F.regexp_extract(file_name, "^part-([0-9]+)", 1).try_cast("int")


def _make_text_splitter(
    spark: SparkSession,
    capacity: int,
    vocabulary: Vocabulary | None,
    with_content: bool,
) -> tuple[Callable[[_Batches], _Batches], str]:
    """Return a function that splits texts every ``capacity`` tokens, and the schema suffix for its
    content column."""
    tokenizer_json = vocabulary and Path(vocabulary.tokenizer_file).read_text("utf-8")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)
    content_col, content_type = (
        ("ids", "array<int>") if vocabulary else ("text", "string")
    )

    def split_texts(batches: _Batches) -> _Batches:
        # Scope the encoder's cache to the task to free worker memory for other stages.
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for batch_slice in iter_batch_slices(texts, SLICE_BYTES):
                if vocabulary:
                    token_ids, token_counts = encoder.encode(
                        texts[batch_slice], vocabulary.end_id
                    )
                    text_indices, piece_indices, sizes = _compute_piece_layout(
                        token_counts, capacity
                    )
                    content = list_array(token_ids, sizes_to_offsets(sizes))
                else:
                    words = Words.of(texts[batch_slice])
                    text_indices, piece_indices, sizes = _compute_piece_layout(
                        words.counts + 1, capacity
                    )
                    content = _split_at_words(
                        words, text_indices, piece_indices * capacity
                    )
                pieces = batch[batch_slice].drop_columns("text").take(text_indices)
                pieces = pieces.append_column("piece", piece_indices).append_column(
                    "n_tokens", sizes
                )
                yield (
                    pieces.append_column(content_col, content)
                    if with_content
                    else pieces
                )

    return split_texts, f", {content_col} {content_type}" if with_content else ""


def _compute_piece_layout(
    token_counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's text index, its index within that text, and its size in tokens."""
    text_indices, piece_indices = expand_groups(-(-token_counts // capacity))
    sizes = np.minimum(token_counts[text_indices] - piece_indices * capacity, capacity)
    return text_indices, piece_indices.astype(np.int32), sizes.astype(np.int32)


def _split_at_words(
    words: Words, text_indices: np.ndarray, first_word: np.ndarray
) -> pa.Array:
    """Split the texts into pieces that start at the word indices in ``first_word``."""
    # The last piece may contain only the end token, in which case it starts at the added newline.
    word_starts = np.r_[words.starts, 0][words.offsets[text_indices] + first_word]
    starts = np.where(
        first_word < words.counts[text_indices],
        word_starts,
        words.text_offsets[text_indices + 1] - 1,
    )
    starts = (
        np.where(first_word > 0, starts, words.text_offsets[text_indices])
        - text_indices
    )
    data = np.delete(words.data, words.text_offsets[1:] - 1)
    return binary_array(data, np.r_[starts, len(data)]).view(pa.string())


def _iter_consecutive_pools(batches: _Batches, pool_size: int) -> Iterator[pa.Table]:
    """Yield pools of consecutive pieces, flushing when the shard changes or the buffer reaches
    ``pool_size`` pieces or ``_RUN_BYTES``."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        while len(batch):
            remaining_capacity = pool_size - sum(map(len, buffer))
            is_full = (
                not remaining_capacity
                or sum(buffered.nbytes for buffered in buffer) >= _RUN_BYTES
            )
            if buffer and (is_full or buffer[0]["shard"][0] != batch["shard"][0]):
                yield pa.Table.from_batches(buffer)
                buffer, remaining_capacity = [], pool_size
            num_rows = min(
                [
                    remaining_capacity,
                    *np.flatnonzero(mark_run_starts(batch["shard"].to_numpy()))[1:2],
                ]
            )
            buffer.append(batch[:num_rows])
            batch = batch[num_rows:]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_pool(pieces: pa.Table, rules: PackingRules, first_id: int) -> pa.Table:
    """Pack a pool's pieces into sequences, assigning ids from ``first_id`` in random order."""
    sort_lengths = np.maximum(
        pieces["n_tokens"].to_numpy(), int(rules.capacity * _SHORT_FRACTION)
    )
    sort_keys = [
        ("length", "descending"),
        ("source", "ascending"),
        ("n_tokens", "descending"),
    ]
    sort_keys += [
        (name, "ascending")
        for name in _TIE_BREAK_COLUMNS
        if name in pieces.column_names
    ]
    packing_order = pc.sort_indices(
        pieces.append_column("length", [sort_lengths]), sort_keys
    ).to_numpy()
    columns = (
        pieces[name].take(packing_order).to_pylist()
        for name in ("n_tokens", "source", "cluster")
    )
    bins, offsets = map(np.array, zip(*pack_best_fit(list(zip(*columns)), rules)))
    bins = np.random.default_rng(first_id).permutation(bins.max() + 1)[bins]
    output_order = np.lexsort((offsets, bins))
    packed = pieces.take(packing_order[output_order]).add_column(
        0, "offset", [offsets[output_order].astype(np.int32)]
    )
    return packed.add_column(0, "sequence_id", [first_id + bins[output_order]])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in sequences of 2,048 words and end tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), with_text=False)
