"""Tables are replaced atomically and require a shared directory on a cluster."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frostline.sources.database import Database, Table
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import shared_folder
from tests.helpers import assert_same_rows

NUMBERS = Table("numbers", "It's a table with a \\ in its comment")


def test_replace_can_read_from_target_table(spark, database):
    database.replace(NUMBERS, spark.range(3))
    for _ in range(2):
        database.replace(
            NUMBERS, database.read(NUMBERS).withColumn("id", F.col("id") + 10)
        )
    assert_same_rows(database.read(NUMBERS), [(20,), (21,), (22,)])
    assert (
        spark.catalog.getTable(database.qualified(NUMBERS)).description
        == NUMBERS.comment
    )


def test_failed_write_preserves_existing_rows_and_needs_no_cleanup(spark, database):
    database.replace(NUMBERS, spark.range(2))
    failing_expr = F.when(F.col("id") == 99, F.raise_error("lost")).otherwise(
        F.col("id")
    )
    with pytest.raises(PySparkException):
        database.replace(
            NUMBERS, spark.range(0, 100, 1, 4).select(failing_expr.alias("id"))
        )
    assert_same_rows(database.read(NUMBERS), [(0,), (1,)])

    database.replace(NUMBERS, spark.range(5, 6))
    assert_same_rows(database.read(NUMBERS), [(5,)])


def test_replace_allows_schema_change(spark, database):
    database.replace(NUMBERS, spark.range(2))
    database.replace(
        NUMBERS, create_local_dataframe(spark, "`odd name` STRING", [("x",)])
    )
    stored_df = database.read(NUMBERS)
    assert stored_df.columns == ["odd name"]
    assert_same_rows(stored_df, [("x",)])


def test_overwrites_only_partitions_present_in_input(spark, database):
    table = Table(
        "parts", "Values by part", "value INT, part INT", partition_by=("part",)
    )
    database.create(table)
    for rows in ([(1, 1), (2, 2)], [(3, 2)], []):
        database.overwrite_partitions(
            table, create_local_dataframe(spark, table.columns, rows)
        )
    assert_same_rows(database.read(table), [(1, 1), (3, 2)])


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        shared_folder(fake_cluster_session({"spark.checkpoint.dir": "hdfs:///x/"}))
        == "hdfs:///x"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(fake_cluster_session({}))


def test_new_process_does_not_recreate_matching_catalog_table(
    spark, database, monkeypatch
):
    database.replace(NUMBERS, spark.range(3))
    spark.sql(
        f"ALTER TABLE {database.qualified(NUMBERS)} SET TBLPROPERTIES ('steward' = 'ops')"
    )
    monkeypatch.setattr("frostline.sources.database._registered", {})
    assert Database.at(spark, database.name, None).read(NUMBERS).count() == 3
    properties = spark.sql(
        f"SHOW TBLPROPERTIES {database.qualified(NUMBERS)}"
    ).collect()
    assert ("steward", "ops") in properties
