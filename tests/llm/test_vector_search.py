"""Test graph-based nearest neighbour search against brute-force k-NN."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm.vector_search import VectorIndex, nearest_neighbours
from frostline.sources.reports import create_local_dataframe
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    read_rows,
    collect_tuples,
    write_rows,
)

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>, score STRING"


def brute_force_knn(rows, is_query, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    for query_id, query in zip(ids.tolist(), vectors):
        if is_query(query_id):
            distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
            top_k = [
                i for i in np.lexsort((ids, distances))[: k + 1] if ids[i] != query_id
            ][:k]
            for rank, row_index in enumerate(top_k, start=1):
                yield query_id, rank, int(ids[row_index]), float(distances[row_index])


def assert_recall(actual, expected):
    exact_distances = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row[0], row[2]) in exact_distances]
    assert len(actual) == len(exact_distances) and len(hits) >= 0.95 * len(
        exact_distances
    )
    assert all(
        row[3] == pytest.approx(exact_distances[row[0], row[2]], rel=1e-12)
        for row in hits
    )


def test_recall_on_sample_table(spark, sample_dirs):
    data_dir = str(sample_dirs / "sf0.1")
    expected = list(
        brute_force_knn(read_rows(data_dir, "embeddings"), lambda i: i % 100 == 0)
    )
    assert_recall(collect_tuples(nearest_neighbours(spark, data_dir)), expected)


def test_recall_across_shards_with_clusters_and_many_duplicates(spark):
    rng = np.random.default_rng(7)
    centroids = 20 * rng.normal(size=(6, 12))
    points = centroids[rng.integers(6, size=3_000)] + rng.normal(size=(3_000, 12))
    points[::3] = points[0]
    rows = [
        (i, point.tolist(), "x") for i, point in enumerate(points.astype(np.float32))
    ]
    vectors = create_local_dataframe(spark, VECTOR_SCHEMA, rows)
    index = VectorIndex.build(vectors, shard_size=800)
    shards = index.shards.toArrow().to_pylist()
    assert len(shards) == 4 and all(len(shard["layer_sizes"]) > 1 for shard in shards)
    assert sorted(i for shard in shards for i in shard["ids"]) == list(range(3_000))

    actual = collect_tuples(
        index.search(vectors.filter("vec_id % 50 = 0"), block_bytes=3_000)
    )
    expected = list(brute_force_knn(rows, lambda i: i % 50 == 0))
    assert_recall(actual, expected)
    assert_same_rows(
        *([row for row in result if row[0] == 150] for result in (actual, expected))
    )


def test_recall_on_high_dimensional_vectors_with_column_name_collisions(spark):
    points = np.random.default_rng(3).normal(size=(8_192, 256)).astype(np.float32)
    rows = [(i, point.tolist(), None) for i, point in enumerate(points)]
    colliding_columns = {
        name: F.lit("x")
        for name in ("dimensions", "Shard", "shards", "query_id", "rank")
    }
    vectors = create_local_dataframe(spark, VECTOR_SCHEMA, rows).withColumns(
        colliding_columns
    )
    index = VectorIndex.build(vectors)
    assert index.shards.agg(F.max(F.size("vectors"))).first()[0] * 8 < 9 << 20
    actual = collect_tuples(index.search(vectors.filter("vec_id % 100 = 0")))
    assert_recall(actual, list(brute_force_knn(rows, lambda i: i % 100 == 0)))


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark, tmp_path):
    valid_rows = [
        (0, [1, 0]),
        (9, [1, 1]),
        (4, [1, -1]),
        (-100, [1, 0]),
        (5, [2.0**127, 0]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, NAN], [-INF, 1]]
    rows = [*valid_rows, valid_rows[1], (None, [1, 0]), (700, [1, 0, 0])]
    rows += [(100 * i, vector) for i, vector in enumerate(invalid_vectors, start=1)]
    write_rows(
        tmp_path / "embeddings.parquet", VECTOR_SCHEMA, [(*row, None) for row in rows]
    )
    actual = nearest_neighbours(spark, str(tmp_path))
    assert_same_rows(actual, brute_force_knn(valid_rows, lambda i: i % 100 == 0))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], None)], [(1, [1.0], None), (2, [2.0], None)]]
)
def test_result_is_empty_without_queries_or_candidates(spark, tmp_path, rows):
    write_rows(tmp_path / "embeddings.parquet", VECTOR_SCHEMA, rows)
    assert not collect_tuples(nearest_neighbours(spark, str(tmp_path)))


def test_search_skips_empty_shards(spark):
    rows = [(i, [float(i + 1), 1.0], None) for i in range(12)]
    vectors = create_local_dataframe(spark, VECTOR_SCHEMA, rows)
    index = VectorIndex.build(vectors, shard_size=1)
    shard_ids = [shard for (shard,) in collect_tuples(index.shards.select("shard"))]
    assert len(shard_ids) <= max(shard_ids)
    assert_same_rows(
        index.search(vectors, k=3), brute_force_knn(rows, lambda i: True, k=3)
    )
