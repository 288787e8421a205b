"""Declarative pipeline datasets have the expected types and compute the core tables.

Spark's pipeline runner needs a Spark Connect server, so the tests evaluate the queries directly.
"""

import re
import runpy
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.pipelines.graph_element_registry import (
    GraphElementRegistry,
    graph_element_registration_context,
)

from frostline import model
from frostline.plans import declarative
from frostline.sources.settings import settings_applied
from frostline.sources.topics import FileTopic
from tests.helpers import assert_same_rows, readings_of, make_sensors_df, write_rows
from tests.star_rows import FIRST_MAXIMA, FIRST_BATCH, SENSORS

EXAMPLES = Path(__file__).parents[1] / "examples" / "pipelines"


class DeclarationRecorder(GraphElementRegistry):
    """Records the type and query of each dataset that ``declare`` registers."""

    def __init__(self, declare: Callable[[], None]):
        self.kinds, self.queries = {}, {}
        with graph_element_registration_context(self):
            declare()

    def register_output(self, output) -> None:
        self.kinds[output.name] = type(output).__name__

    def register_flow(self, flow) -> None:
        self.queries[flow.target] = flow.func

    def register_sql(self, sql_text, file_path) -> None:
        raise AssertionError("no dataset is declared in SQL")


def test_batch_tables_are_materialized_views_and_compute_maxima(spark, tmp_path):
    session = spark.newSession()
    sensors_path = write_rows(
        tmp_path / "sensors.parquet", model.SENSOR_SCHEMA, SENSORS
    )
    readings_path = write_rows(
        tmp_path / "readings.parquet", model.READING_SCHEMA, FIRST_BATCH
    )
    recorder = DeclarationRecorder(
        lambda: declarative.declare_batch_tables(session, sensors_path, readings_path)
    )

    assert set(recorder.kinds.values()) == {"MaterializedView"}
    for name in ("dim_sensors", "fact_readings"):
        recorder.queries[name]().createTempView(name)
    assert_same_rows(recorder.queries["fact_warehouse_temperature"](), FIRST_MAXIMA)


def test_only_fact_readings_is_a_streaming_table(spark, tmp_path):
    topic = FileTopic(str(tmp_path))
    recorder = DeclarationRecorder(
        lambda: declarative.declare_stream_tables(spark, "unread", topic)
    )

    assert recorder.kinds == {
        "dim_sensors": "MaterializedView",
        "fact_readings": "StreamingTable",
        "fact_warehouse_temperature": "MaterializedView",
    }
    readings_df = recorder.queries["fact_readings"]()
    assert (
        readings_df.isStreaming and tuple(readings_df.columns) == model.READING_COLUMNS
    )


@pytest.mark.parametrize(
    "spec", ["batch_python", "batch_sql", "stream_python", "stream_sql"]
)
def test_each_example_declares_the_three_tables_once(spark, spec):
    spec_text = (EXAMPLES / f"{spec}.yml").read_text()
    dataset_types = []
    with settings_applied(
        spark, dict(re.findall(r"(frostline\.\w+): (.*)", spec_text))
    ):
        for source in (
            EXAMPLES / name for name in re.findall(r"include: (.*)", spec_text)
        ):
            if source.suffix == ".py":
                dataset_types += DeclarationRecorder(
                    lambda: runpy.run_path(str(source))
                ).kinds.items()
                continue
            for statement in source.read_text().split(";")[:-1]:
                plan = (
                    spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
                )
                assert plan.nodeName() == "CreateMaterializedViewAsSelect"
                dataset_types.append(
                    (re.search(r"VIEW (\w+)", statement)[1], "MaterializedView")
                )
    assert sorted(dataset_types) == [
        ("dim_sensors", "MaterializedView"),
        (
            "fact_readings",
            "StreamingTable" if spec.startswith("stream") else "MaterializedView",
        ),
        ("fact_warehouse_temperature", "MaterializedView"),
    ]


def test_example_sql_computes_maxima(spark):
    session = spark.newSession()
    make_sensors_df(session, SENSORS).createTempView("dim_sensors")
    readings_of(session, FIRST_BATCH).createTempView("fact_readings")
    query = (EXAMPLES / "maxima.sql").read_text().rpartition("\nAS ")[2]
    assert_same_rows(session.sql(query), FIRST_MAXIMA)
