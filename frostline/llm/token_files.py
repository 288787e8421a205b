"""Writes a corpus as token ids in Parquet list columns, laid out for selective reads.

The files are sorted by document id, so readers can use row group statistics and page indexes for
data skipping. Token ids are dictionary or delta encoded. Counts and offsets are stored in separate
columns, so they can be read without scanning the tokens.

    <folder>/shards     doc_id, shard, offset (token offset within the shard), n_tokens, ids
    <folder>/manifest   shard, first_doc_id, last_doc_id, documents, tokens, shard_start
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.arrays import list_array, sizes_to_offsets
from frostline.llm.corpus import read_table
from frostline.llm.texts import iter_batch_slices, encode_utf8
from frostline.llm.tokenizer import Encoder
from frostline.operators.joins import join_lookup
from frostline.operators.ordered import preceding_frame
from frostline.sources.scratch import new_scratch_path, releasing_shuffles

_SHARD_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, shard_start long"
_SLICE_BYTES = 6 << 20


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet row group, page and encoding options. ``encoding`` is ``dictionary`` or ``delta``."""

    encoding: str = "dictionary"
    row_group_bytes: int = 4 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's Parquet writer, which adds page indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding '{self.encoding}'")
        return {
            # Version 2 pages use delta encoding for integers that are not dictionary encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "compression": "zstd",
        }


@dataclass(frozen=True)
class TokenFiles:
    """A tokenized corpus stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer_file: str,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> "TokenFiles":
        """Tokenize each ``text`` in full, append ``end_id``, and write the token ids to a new
        ``folder`` in ascending ``doc_id`` order. The manifest is written last as a commit marker.

        A null text is treated as empty and yields only ``end_id``. Null ids sort last. Rows with
        duplicate ids are all written, ordered by text hash. Other columns are ignored.
        ``tokenizer_file`` only needs to be readable on the driver. Empty input produces files with
        no rows. Even a very long text is tokenized in a single task and stored as one row.
        """
        spark = docs.sparkSession
        # Broadcast values live as long as the worker, so the encoder's cache persists across tasks.
        broadcast = spark.sparkContext.broadcast(
            (Path(tokenizer_file).read_text("utf-8"), {})
        )

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = Encoder(*broadcast.value)
            shard = TaskContext.get().partitionId()
            n_written = 0
            for batch in batches:
                texts = batch["text"].cast(pa.binary())
                for rows in iter_batch_slices(texts, _SLICE_BYTES):
                    token_ids, counts = encoder.encode(texts[rows], end_id)
                    offsets = sizes_to_offsets(counts)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][rows],
                            "shard": np.full(len(counts), shard, np.int32),
                            "offset": n_written + offsets[:-1],
                            "n_tokens": counts,
                            "ids": list_array(token_ids, offsets),
                        }
                    )
                    n_written += len(token_ids)

        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
        text = encode_utf8(F.make_valid_utf8("text")).alias("text")
        input_df = docs.select(F.col("doc_id").cast("long"), text)
        sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        files = cls(spark, str(folder).rstrip("/"))
        with releasing_shuffles(spark):
            writer = sorted_df.mapInArrow(encode, _SHARD_SCHEMA).write.options(
                **layout.options
            )
            writer.parquet(f"{files.folder}/shards")
        broadcast.destroy()

        shard_stats_df = files._shards.groupBy("shard").agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
        start = F.coalesce(
            F.sum("tokens").over(preceding_frame(Window.orderBy("shard"))), F.lit(0)
        )
        shard_stats_df.withColumn("shard_start", start).write.parquet(
            f"{files.folder}/manifest"
        )
        return files

    @property
    def manifest(self) -> DataFrame:
        """The manifest table, with one row per shard file."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    @property
    def documents(self) -> DataFrame:
        """The documents, with ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids``.

        Filtering on ``doc_id`` skips row groups and pages. Omitting ``ids`` avoids reading tokens.
        """
        joined_df = join_lookup(
            self._shards, self.manifest.select("shard", "shard_start"), ["shard"]
        )
        start = F.col("shard_start") + F.col("offset")
        return joined_df.select("doc_id", start.alias("start"), "n_tokens", "ids")

    @property
    def _shards(self) -> DataFrame:
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.folder}/shards")


def ids_crc32(token_ids: Column) -> Column:
    """Compute the CRC-32 of each id list, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        offsets = id_lists.offsets.to_pylist()
        checksums = [
            zlib.crc32(values[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        return pa.array(checksums, pa.int64())

    return compute_checksums(token_ids)


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as byte-level BPE ids, and read back their offsets, sizes and checksums.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = read_table(spark, data_dir, "documents")
    files = TokenFiles.write(
        docs, new_scratch_path(spark, "tokens"), tokenizer_file, end_id=2
    )
    checksum = ids_crc32(F.col("ids")).alias("ids_crc32")
    return files.documents.select("doc_id", "start", "n_tokens", checksum)
