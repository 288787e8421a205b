"""Test that the block-to-shard exchange is correct and its message count scales linearly."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from frostline.llm import blocks
from frostline.llm.arrays import factorize_sorted
from frostline.llm.blocks import Blocks, LookupRequest, add_up
from frostline.sources.scratch import materialize
from tests.helpers import assert_same_rows


def test_message_count_scales_linearly_with_block_count(spark, monkeypatch):
    def encode(batch):
        return {"keys": batch["key"].to_numpy().astype(np.uint64)}, 0

    def lookup_totals(block):
        keys, counts = np.unique(block["keys"], return_counts=True)
        (totals,) = yield [LookupRequest(keys, lambda: {"weights": counts})]
        return pa.table({"key": keys.astype(np.int64), "total": totals})

    def materialize_spy(rows, purpose, compression, buckets=None):
        materialized_df = materialize(rows, purpose, compression, buckets)
        if purpose == "relayed":
            relay_counts[num_blocks].append(materialized_df.count())
        return materialized_df

    relay_counts = {9: [], 36: []}
    monkeypatch.setattr(blocks, "MAX_FAN", 4)
    monkeypatch.setattr(blocks, "materialize", materialize_spy)
    for num_blocks in relay_counts:
        df = spark.range(num_blocks * 100, numPartitions=1)
        df = df.selectExpr("id * id % 1009 AS key", "binary('123456') AS text")
        exchange = Blocks.store(df, encode, block_bytes=600).ask(
            lookup_totals, {"weights": int}, add_up
        )
        totals = Counter(i * i % 1009 for i in range(num_blocks * 100))
        result_df = exchange.conclude(lookup_totals, "key long, total long")
        assert_same_rows(result_df.distinct(), totals.items())
        assert exchange.found == len(totals)
    assert [*map(len, relay_counts.values())] == [1, 2] and max(
        relay_counts[36]
    ) <= 4 * relay_counts[9][0] <= 320


def test_later_pass_does_not_shuffle_blocks_or_earlier_responses(spark):
    def encode(batch):
        return {"keys": batch["id"].to_numpy().astype(np.uint64)}, 0

    def lookup_group_sizes(block):
        columns = {"id": block["keys"].astype(np.int64)}
        unit_weights = {"weights": np.ones(len(block["keys"]), np.int64)}
        for modulus in (2, 3, 5):
            request = LookupRequest(
                block["keys"] % np.uint64(modulus), lambda: unit_weights
            )
            (columns[f"alike_{modulus}"],) = yield [request]
        return pa.table(columns)

    df = spark.range(300, numPartitions=3).selectExpr("id", "binary('123456') AS text")
    exchange = Blocks.store(df, encode, block_bytes=150)
    for _ in range(3):
        exchange = exchange.ask(lookup_group_sizes, {"weights": int}, add_up)
    result_df = exchange.conclude(
        lookup_group_sizes, "id long, alike_2 long, alike_3 long, alike_5 long"
    )
    assert_same_rows(result_df, [(i, 150, 100, 60) for i in range(300)])
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("fan", "waves", "tables"), [(4096, 3, 3), (3, 2, 2), (2, 5, 2)]
)
def test_waves_partition_shards_without_changing_results(
    spark, monkeypatch, fan, waves, tables
):
    def encode(batch):
        return {"keys": batch["key"].to_numpy().astype(np.uint64)}, 0

    def lookup_totals(block):
        keys, counts = np.unique(block["keys"], return_counts=True)
        (totals,) = yield [LookupRequest(keys, lambda: {"weights": counts})]
        return pa.table({"key": keys.astype(np.int64), "total": totals})

    monkeypatch.setattr(blocks, "MAX_FAN", fan)
    df = spark.range(300, numPartitions=2).selectExpr(
        "id % 97 AS key", "binary('1234') AS text"
    )
    exchange = Blocks.store(df, encode, 160).ask(
        lookup_totals, {"weights": int}, add_up, waves=waves
    )
    totals = Counter(i % 97 for i in range(300))
    assert_same_rows(
        exchange.conclude(lookup_totals, "key long, total long").distinct(),
        totals.items(),
    )
    shards = [
        {row.shard for row in wave.select("shard").collect()}
        for wave in exchange.answers[0]
    ]
    assert shards == [set(range(wave, exchange.fan, tables)) for wave in range(tables)]
    assert exchange.found == 97


@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 6, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_factorize_assigns_ascending_codes_even_for_adjacent_keys(values):
    codes, first_indices = factorize_sorted(np.array(values, np.uint64))
    distinct = sorted(set(values))
    assert codes.tolist() == [distinct.index(value) for value in values]
    assert first_indices.tolist() == [values.index(value) for value in distinct]
