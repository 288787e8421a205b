"""Approximate nearest neighbour search with one small-world graph per shard.

Vectors are hash-partitioned into shards of bounded size, each stored as one row of flat arrays.
Searching never shuffles the shards: blocks of queries are broadcast to them, and each query's top
hits are merged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.arrays import (
    list_array,
    factorize,
    sizes_to_offsets,
    mix64,
    expand_groups,
)
from frostline.llm.corpus import read_table
from frostline.llm.query_blocks import SINGLE_ROW_GROUP_OPTIONS, split_by_size
from frostline.llm.small_world import Graph
from frostline.operators.joins import join_lookup
from frostline.sources.scratch import (
    materialize,
    new_scratch_path,
    get_shuffle_partitions,
    temporary_tables,
)

_SHARD_SCHEMA = (
    "dimensions int, shard long, degree int, layer_sizes array<int>, neighbours array<int>, "
    "vectors array<double>, id_offsets array<long>, ids array<long>"
)
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_DOUBLE_BYTES = 8
_MIN_EF = 128
_QUERY_BATCH_SIZE = 2048


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index. ``shards`` has one row per graph and can be saved like any table.

    Node ``n`` is row ``n`` of ``vectors`` and represents all input rows with that exact vector.
    Their ids are ``ids[id_offsets[n]:id_offsets[n + 1]]``, in ascending order.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_size: int = 8192,
        degree: int = 16,
        ef: int = 64,
        shard_bytes: int = 8 << 20,
    ) -> "VectorIndex":
        """Index each ``embedding`` by its ``vec_id``, in shards of about ``shard_size`` vectors or
        ``shard_bytes``, whichever is smaller.

        Rows are dropped if the id or vector is null, or if the vector is empty, all zeros or
        contains a null or non-finite value. Duplicate rows are removed. Vectors of different
        dimensions go to separate graphs and are never compared. Other columns are ignored, and an
        empty input produces an empty index.
        """
        valid_df = _filter_valid_vectors(vectors)
        shard_capacity = F.least(
            F.lit(shard_size), F.ceil(shard_bytes / _vector_bytes())
        )
        num_shards = F.ceil(F.count_distinct(_row_hash()) / shard_capacity).alias(
            "shards"
        )
        shard_id = F.pmod(_row_hash(), F.col("shards")).alias("shard")

        def build_shard(shard_rows: pa.Table) -> pa.Table:
            return _build_shard(shard_rows, degree, ef)

        spark = vectors.sparkSession
        index_path = new_scratch_path(spark, "index")
        with temporary_tables():
            shard_counts = materialize(
                valid_df.groupBy("dimensions").agg(num_shards), "counts"
            )
            sharded = join_lookup(valid_df.distinct(), shard_counts, ["dimensions"])
            sharded = sharded.select("dimensions", shard_id, "vec_id", "embedding")
            # Shards are small but CPU-intensive, so partitions must not be coalesced by size.
            sharded = sharded.repartition(
                4 * get_shuffle_partitions(spark), "dimensions", "shard"
            )
            graphs = sharded.groupBy("dimensions", "shard").applyInArrow(
                build_shard, _SHARD_SCHEMA
            )
            graphs.write.options(**SINGLE_ROW_GROUP_OPTIONS).parquet(index_path)
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(index_path))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        ef: int | None = None,
        block_bytes: int = 32 << 20,
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query by Euclidean distance.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the double-precision distance as
        ``score``; ties go to the smaller id. A query never matches its own id. Queries have the
        same columns and validation as indexed rows. If an id has several vectors, on either side,
        the minimum distance is used. A larger ``ef`` improves recall; it defaults to the number of
        dimensions or 128, whichever is larger. The index is scanned once per ``block_bytes`` of
        queries.
        """
        spark = queries.sparkSession
        output_path = new_scratch_path(spark, "neighbours")
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        with temporary_tables():
            queries = materialize(_filter_valid_vectors(queries).distinct(), "queries")
            for query_block in split_by_size(
                queries, "vec_id", _vector_bytes(), block_bytes
            ):
                nearest = (
                    self._hits(query_block, k, ef)
                    .groupBy("query_id", "vec_id")
                    .agg(F.min("score").alias("score"))
                    .select("query_id", rank.alias("rank"), "vec_id", "score")
                    .filter(F.col("rank") <= k)
                )
                nearest.write.mode("append").parquet(output_path)
        return spark.read.schema(nearest.schema).parquet(output_path)

    def _hits(self, query_block: DataFrame, k: int, ef: int | None) -> DataFrame:
        """Return each index partition's top ``k`` hits for every query in the block."""
        bc_block = query_block.sparkSession.sparkContext.broadcast(
            query_block.toArrow()
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_hits = []
            for shard in (
                batch[row : row + 1] for batch in batches for row in range(len(batch))
            ):
                dims = shard["dimensions"][0].as_py()
                if queries := bc_block.value.filter(
                    pc.equal(bc_block.value["dimensions"], dims)
                ):
                    hits = _search_shard(
                        queries, shard, k, max(ef or max(dims, _MIN_EF), k + 1)
                    )
                    top_hits = [_top_k_hits(pa.concat_tables([*top_hits, hits]), k)]
            for hits in top_hits:
                yield from hits.to_batches()

        return self.shards.mapInArrow(search_partition, _HITS_SCHEMA)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists(embedding, lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.size(embedding).alias("dimensions"),
        F.col("vec_id").cast("long"),
        embedding.alias("embedding"),
    )


def _row_hash() -> Column:
    return F.xxhash64("vec_id", "embedding")


def _vector_bytes() -> Column:
    return F.col("dimensions").cast("long") * _DOUBLE_BYTES


def _to_embedding_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )


def _build_shard(shard_rows: pa.Table, degree: int, ef: int) -> pa.Table:
    ids = shard_rows["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(shard_rows)
    # Use a deterministic pseudo-random order that is independent of the input order.
    order = np.lexsort((*vectors.T, mix64(mix64(ids.view(np.uint64)))))
    ids, vectors = ids[order], vectors[order]
    node_ids, first_indices = factorize(vectors.view(np.uint8))
    graph = Graph.build(vectors[first_indices], degree, ef)
    arrays = {
        "layer_sizes": np.array([len(layer) for layer in graph.layers], np.int32),
        "neighbours": graph.flat,
        "vectors": graph.vectors.reshape(-1),
        "id_offsets": sizes_to_offsets(np.bincount(node_ids)),
        "ids": ids[np.lexsort((ids, node_ids))],
    }
    row = {name: shard_rows[name][:1] for name in ("dimensions", "shard")}
    row["degree"] = np.array([degree], np.int32)
    row |= {
        name: list_array(array, np.array([0, len(array)]))
        for name, array in arrays.items()
    }
    return pa.table(row)


def _search_shard(
    query_block: pa.Table, shard: pa.RecordBatch, k: int, ef: int
) -> pa.Table:
    """Search one shard in batches of queries to limit the memory used by the search beams."""
    batch_starts = range(0, len(query_block), _QUERY_BATCH_SIZE)
    batches = (query_block.slice(start, _QUERY_BATCH_SIZE) for start in batch_starts)
    return pa.concat_tables(
        _top_k_hits(_search_query_batch(batch, shard, k, ef), k) for batch in batches
    )


def _search_query_batch(
    query_batch: pa.Table, shard: pa.RecordBatch, k: int, ef: int
) -> pa.Table:
    queries = _to_embedding_matrix(query_batch)
    sizes, neighbours, vectors, id_offsets, ids = (
        shard[name][0].values.to_numpy()
        for name in ("layer_sizes", "neighbours", "vectors", "id_offsets", "ids")
    )
    vectors = vectors.reshape(-1, queries.shape[1])
    nodes, dists = Graph.from_flat(
        vectors, sizes, shard["degree"][0].as_py(), neighbours
    ).search(queries, ef)
    # Of duplicate vectors, only the k smallest ids can rank. Keep one extra for a self-match.
    id_counts = np.where(nodes >= 0, np.minimum(np.diff(id_offsets), k + 1)[nodes], 0)
    hit, duplicate_index = expand_groups(id_counts.reshape(-1))
    query_ids = query_batch["vec_id"].to_numpy()[hit // ef]
    vec_ids = ids[id_offsets[nodes.flat[hit]] + duplicate_index]
    hits = pa.table(
        {"query_id": query_ids, "vec_id": vec_ids, "score": np.sqrt(dists.flat[hit])}
    )
    return hits.filter(query_ids != vec_ids)


def _top_k_hits(hits: pa.Table, k: int) -> pa.Table:
    hits = hits.group_by(["query_id", "vec_id"], use_threads=False)
    hits = hits.aggregate([("score", "min")]).rename_columns({"score_min": "score"})
    hits = hits.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    _, hits_per_query = np.unique(hits["query_id"].to_numpy(), return_counts=True)
    return hits.filter(expand_groups(hits_per_query)[1] < k)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex.build(vectors).search(vectors.filter(F.col("vec_id") % 100 == 0))
