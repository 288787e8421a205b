"""Compaction merges small files while preserving all readings and the streaming checkpoint."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from frostline import model
from frostline.plans.star import FACT_READINGS
from frostline.sources.database import Database
from frostline.sql_files import read_duckdb_query
from frostline.streaming.compaction import (
    compact_readings,
    compact_streaming_readings,
    ingest_and_compact,
)
from frostline.streaming.ingestion import ingest_readings
from tests.helpers import (
    NAN,
    assert_same_rows,
    temperature_reading,
    run_duckdb_query,
    make_messages_df,
    datetime_at,
    encode_payload,
    readings_of,
    collect_tuples,
)
from tests.test_crash_safety import CRASH_POINTS, crashing

BATCHES = [
    [temperature_reading("a", 0, 1.0), temperature_reading("a", 0, 1.0)],
    [temperature_reading("b", 1, NAN), (None,) * 5],
    [temperature_reading("a", 2, None)],
]


def publish_and_compact(feed, *batches, **options):
    for readings in batches:
        messages = [
            (offset, 0, datetime_at(0), encode_payload(row))
            for offset, row in enumerate(readings)
        ]
        feed.topic.store(make_messages_df(feed.spark, messages).coalesce(1))
    ingest_and_compact(feed, **options)


def stored(database):
    return database.read(FACT_READINGS).select(*model.READING_COLUMNS)


def list_data_files(database):
    files_df = database.read(FACT_READINGS).select(F.input_file_name()).distinct()
    return {Path(name.removeprefix("file://")) for (name,) in collect_tuples(files_df)}


def test_compaction_merges_small_files_and_skips_large_file(spark, feed):
    large_batch = [temperature_reading(f"s{i}", i, i / 7) for i in range(500)]
    publish_and_compact(feed, BATCHES[0], large_batch)
    publish_and_compact(feed, BATCHES[1])
    *small_files, largest_file = sorted(
        list_data_files(feed.database), key=lambda file: file.stat().st_size
    )

    obsolete_dirs = compact_readings(
        feed.database, large_bytes=largest_file.stat().st_size
    )

    assert {Path(folder.removeprefix("file:")) for folder in obsolete_dirs} == {
        f.parent for f in small_files
    }
    files_after = list_data_files(feed.database)
    assert (
        len(files_after) == 2
        and largest_file in files_after
        and files_after.isdisjoint(small_files)
    )
    assert (
        compact_readings(feed.database, large_bytes=largest_file.stat().st_size) == []
    )
    reopened_db = Database.scratch(spark, feed.database.folder)
    assert_same_rows(stored(reopened_db), BATCHES[0] + large_batch + BATCHES[1])
    table = spark.catalog.getTable(reopened_db.qualified(FACT_READINGS))
    assert (table.name, table.description) == ("fact_readings", FACT_READINGS.comment)


@pytest.mark.parametrize("when", CRASH_POINTS)
def test_failed_compaction_leaves_table_intact(feed, when):
    for readings in BATCHES[:2]:
        publish_and_compact(feed, readings)
    with crashing(when):
        compact_readings(feed.database)
    assert_same_rows(stored(feed.database), BATCHES[0] + BATCHES[1])

    publish_and_compact(feed, BATCHES[2], compact_every=3)
    assert_same_rows(stored(feed.database), sum(BATCHES, []))
    assert len(list_data_files(feed.database)) == 1


def test_runs_with_and_without_compaction_share_table_and_checkpoint(feed):
    publish_and_compact(feed, BATCHES[0])
    feed.topic.store(
        make_messages_df(
            feed.spark, [(0, 1, datetime_at(0), encode_payload(BATCHES[2][0]))]
        )
    )
    ingest_readings(feed)
    assert len(compact_readings(feed.database)) == 2
    publish_and_compact(feed, BATCHES[1])
    assert_same_rows(stored(feed.database), sum(BATCHES, []))


def test_stream_rejects_batch_table_with_different_partitioning(feed):
    feed.database.replace(FACT_READINGS, readings_of(feed.spark, BATCHES[0]))
    with pytest.raises(ValueError, match="partitioned differently"):
        ingest_readings(feed)
    assert_same_rows(stored(feed.database), BATCHES[0])


def test_compact_and_resume_ingests_each_message_exactly_once(spark, odd_dir):
    rows = collect_tuples(compact_streaming_readings(spark, odd_dir))
    before, compacted, resumed = (
        [row[1:] for row in rows if row[0] == stage]
        for stage in ("before", "compacted", "resumed")
    )
    assert_same_rows([row[:3] for row in compacted], [row[:3] for row in before])
    assert before[0][3] >= 3 and compacted[0][3] == 1 < resumed[0][3]
    messages = run_duckdb_query(
        read_duckdb_query("streaming", "decoded_messages"), odd_dir
    )
    assert {row[0]: row[1] for row in resumed} == Counter(
        messages["sensor_id"].to_pylist()
    )
