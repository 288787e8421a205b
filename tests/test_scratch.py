"""Test that intermediate tables are retained while in use and cleaned up afterwards."""

import pytest
from pyspark.sql import functions as F

from frostline.plans.segments import overwrite_readings
from frostline.plans.upserts import merge_export
from frostline.sources.landing import land
from frostline.sources.scratch import BucketSpec, materialize, temporary_tables
from frostline.sources.topics import FileTopic
from frostline.streaming.feed import Feed
from tests.helpers import (
    temperature_reading,
    make_messages_df,
    datetime_at,
    encode_payload,
    readings_of,
    collect_tuples,
)


def test_scope_drops_own_tables_and_passes_result_to_outer_scope(spark, stored_tables):
    existing_df = materialize(spark.range(3), "earlier")
    with temporary_tables():
        with temporary_tables() as keep:
            doubled_df = materialize(existing_df.select(2 * F.col("id")), "doubled")
            result_df = keep(doubled_df.union(existing_df), "result")
        assert stored_tables() == ["earlier", "result"]
        assert sorted(collect_tuples(result_df)) == [(0,), (0,), (1,), (2,), (2,), (4,)]
    assert stored_tables() == ["earlier"] and existing_df.count() == 3


def test_failed_scope_retains_its_tables_and_does_not_track_later_ones(
    spark, stored_tables
):
    with pytest.raises(ZeroDivisionError), temporary_tables():
        materialize(spark.range(1), "evidence")
        raise ZeroDivisionError
    materialize(spark.range(1), "later")
    with temporary_tables():
        materialize(spark.range(1), "passing")
    assert stored_tables() == ["evidence", "later"]


def test_identically_bucketed_tables_join_without_shuffle(
    spark, stored_tables, without_broadcasts
):
    tables_before = spark.catalog.listTables()
    buckets = BucketSpec("id", 3)
    with temporary_tables():
        evens_df = materialize(spark.range(0, 20, 2), "evens", buckets=buckets)
        triples_df = materialize(spark.range(0, 20, 3), "triples", buckets=buckets)
        joined_df = evens_df.join(triples_df, "id")
        assert sorted(collect_tuples(joined_df)) == [(0,), (6,), (12,), (18,)]
        assert (
            "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert spark.catalog.listTables() == tables_before
    assert stored_tables() == []


def test_bucketing_is_preserved_without_repartitioning(
    spark, stored_tables, without_broadcasts
):
    buckets = BucketSpec("id", 3)
    with temporary_tables():
        evens_df = spark.range(0, 20, 2, numPartitions=5)
        evens_df = materialize(
            evens_df, "evens", buckets=buckets._replace(gather=False)
        )
        triples_df = materialize(spark.range(0, 20, 3), "triples", buckets=buckets)
        joined_df = evens_df.join(triples_df, "id")
        assert len(evens_df.inputFiles()) >= 5 and len(triples_df.inputFiles()) <= 4
        assert sorted(collect_tuples(joined_df)) == [(0,), (6,), (12,), (18,)]
        assert (
            "Exchange" not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
    assert stored_tables() == []


def test_land_and_merge_clean_up_temporary_tables(
    spark, database, stored_tables, tmp_path
):
    readings_df = readings_of(
        spark, [temperature_reading("t", 0, 1.0), temperature_reading("t", 600, 2.0)]
    )
    assert land(readings_df, str(tmp_path / "delivered")) == 2
    overwrite_readings(database, readings_df)
    merge_export(database, readings_df, "again")
    assert stored_tables() == []


def test_micro_batch_cleans_up_temporary_tables(
    spark, database, stored_tables, tmp_path
):
    feed = Feed(
        FileTopic(str(tmp_path / "topic")), database, str(tmp_path / "progress")
    )
    feed.topic.store(
        make_messages_df(
            spark,
            [(0, 0, datetime_at(0), encode_payload(temperature_reading("t", 0, 1.0)))],
        )
    )
    observed = []

    def process_batch(batch_df, _batch_id):
        observed.append((materialize(batch_df, "batch").count(), stored_tables()))

    feed.for_each_batch(feed.messages(), feed.progress_dir, process_batch)
    assert observed == [(1, ["batch"])] and stored_tables() == []
