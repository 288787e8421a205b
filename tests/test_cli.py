"""End-to-end CLI tests, from landing input files to auditing the output tables."""

import inspect
import os
import re
import subprocess
import sys
from pathlib import Path

import pytest

from frostline import cli
from frostline.cli import main
from frostline.jobs import STREAM_CONSUMERS, JOBS, UPDATES
from frostline.model import READING_SCHEMA
from frostline.plans.compliance import DAILY_COMPLIANCE
from frostline.plans.segments import read_stored_readings
from frostline.plans.star import FACT_READINGS, HOURLY_SUMMARY, WAREHOUSE_TEMPERATURE
from frostline.plans.upserts import REJECTED_READINGS
from frostline.schedule import Schedule
from frostline.sources.exports import Exports
from frostline.sources.topics import FileTopic
from frostline.sql_files import read_duckdb_query
from frostline.streaming.ingestion import ENRICHED_READINGS
from tests.helpers import assert_same_rows, run_duckdb_query, datetime_at, write_rows
from tests.simulator import seed_batch, seed_stream, synthetic_sensors

MAXIMA_SQL = """
    SELECT location, max(value) AS max_temperature FROM readings JOIN sensors USING (sensor_id)
    WHERE sensor_type = 'temperature' GROUP BY location
"""


def parse_row_counts(output: str) -> dict[str, int]:
    counts = re.findall(r"\|(\w+) *\|[A-Z][^|]*\|(\d+) *\|", output)
    return {table: int(count) for table, count in counts}


def get_audited_row_counts(database, capsys) -> dict[str, int]:
    main(["audit", "--database", database.name])
    return parse_row_counts(capsys.readouterr().out)


def seed_files(spark, data_dir: Path, days: int = 7) -> None:
    seed_batch(
        synthetic_sensors(spark), Exports(spark, str(data_dir)), Schedule(days=days)
    )


def seed_topic(
    spark, data_dir: Path, seed: int, sensor_count: int = 10, days: int = 7
) -> None:
    sensors_df = synthetic_sensors(spark, sensor_count, seed=seed)
    topic = FileTopic(str(data_dir / "topic"))
    seed_stream(
        sensors_df, Exports(spark, str(data_dir)), topic, Schedule(days=days), seed
    )


def test_batch_job_loads_landed_files(database, tmp_path, capsys):
    seed_files(database.spark, tmp_path / "exported")
    main(["land", "--data-dir", str(tmp_path / "exported"), "--to", str(tmp_path)])
    main(["batch", "--data-dir", str(tmp_path), "--database", database.name, "--sql"])

    counts = get_audited_row_counts(database, capsys)
    assert (counts["dim_sensors"], counts["fact_readings"]) == (10, 10_080)
    assert_same_rows(
        database.read(WAREHOUSE_TEMPERATURE),
        run_duckdb_query(MAXIMA_SQL, str(tmp_path)),
    )


def test_stream_appends_second_batch_and_reuses_registry(database, tmp_path, capsys):
    path_args = ["--data-dir", str(tmp_path), "--topic-dir", str(tmp_path / "topic")]
    db_args = [
        "--database",
        database.name,
        "--progress-dir",
        str(tmp_path / "progress"),
    ]
    for seed, sensor_count in ((1, 10), (2, 3)):
        seed_topic(database.spark, tmp_path, seed, sensor_count)
        main(["stream", *path_args, *db_args])

    counts = get_audited_row_counts(database, capsys)
    assert (counts["dim_sensors"], counts["fact_readings"]) == (10, 20_160)


def test_new_processes_resume_and_audit_without_a_metastore(spark, tmp_path):
    conf_dir = tmp_path / "settings"
    conf_dir.mkdir()
    (conf_dir / "spark-defaults.conf").write_text(
        "spark.ui.enabled false\nspark.master local[2]\n"
    )
    source_root = str(Path(cli.__file__).parents[1])
    env = os.environ | {"SPARK_CONF_DIR": str(conf_dir), "PYTHONPATH": source_root}

    def run_in_subprocess(*args: str) -> str:
        command = [sys.executable, "-m", "frostline", *args, "--database", "cold_chain"]
        options = {"env": env, "cwd": tmp_path, "capture_output": True, "text": True}
        return subprocess.run(command, **options, check=True, timeout=300).stdout

    path_args = [
        "--data-dir",
        str(tmp_path),
        "--topic-dir",
        "topic",
        "--progress-dir",
        "progress",
    ]
    for seed, location_args in (
        (1, ["--location", str(tmp_path / "elsewhere")]),
        (2, []),
    ):
        seed_topic(spark, tmp_path, seed, days=1)
        run_in_subprocess("stream", *path_args, *location_args)
        for consumed_file in (tmp_path / "topic").rglob("*.parquet"):
            consumed_file.unlink()
    counts = parse_row_counts(run_in_subprocess("audit"))
    assert (len(counts), counts["dim_sensors"], counts["fact_readings"]) == (
        3,
        10,
        2_880,
    )


def test_broker_options_are_passed_to_kafka_reader(spark, database, monkeypatch):
    topics = []
    monkeypatch.setattr(cli, "run_stream_job", lambda topic, *_: topics.append(topic))
    common_args = [
        "--data-dir",
        "x",
        "--database",
        database.name,
        "--progress-dir",
        "x",
        "--brokers",
        "b:1",
    ]
    main(["stream", *common_args])
    main(
        [
            "stream",
            *common_args,
            "--accept-loss",
            "--option",
            "minPartitions=64",
            "--option",
            "a=b=c",
        ]
    )
    default_options, custom_options = (topic.reader_options() for topic in topics)
    assert default_options["failOnDataLoss"] == "true"
    assert custom_options == default_options | {
        "failOnDataLoss": "false",
        "minPartitions": "64",
        "a": "b=c",
    }


def test_run_writes_job_output(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["run", "plan_spot_checks", "--data-dir", odd_dir, "--output", output_path])
    assert_same_rows(
        spark.read.parquet(output_path), JOBS["plan_spot_checks"](spark, odd_dir)
    )


def test_run_accepts_time_option_only_for_jobs_that_support_it(
    spark, odd_dir, tmp_path
):
    output_path = str(tmp_path / "result")
    as_of = datetime_at(86_400)
    args = ["--data-dir", odd_dir, "--output", output_path, "--time", as_of.isoformat()]
    main(["run", "sensor_last_seen", *args])
    assert_same_rows(
        spark.read.parquet(output_path), JOBS["sensor_last_seen"](spark, odd_dir, as_of)
    )
    with pytest.raises(SystemExit, match="takes no --time"):
        main(["run", "reporting_gaps", *args])


def test_merge_export_upserts_into_stored_readings(database, tmp_path):
    initial_args, update_args = (
        ["--data-dir", str(tmp_path / name)] for name in ("first", "later")
    )
    seed_files(database.spark, tmp_path / "first", days=1)
    seed_files(database.spark, tmp_path / "later", days=2)
    main(["batch", *initial_args, "--database", database.name])
    main(["update", "merge_export", *update_args, "--database", database.name])
    stored_df = read_stored_readings(database)
    assert_same_rows(stored_df, run_duckdb_query("FROM readings", update_args[1]))


def test_retire_readings_requires_and_applies_cutoff_time(database, tmp_path):
    seed_files(database.spark, tmp_path, days=2)
    common_args = ["--data-dir", str(tmp_path), "--database", database.name]
    main(["batch", *common_args])
    with pytest.raises(SystemExit, match="needs a --time"):
        main(["update", "retire_readings", *common_args])
    main(["update", "retire_readings", *common_args, "--time", "2024-01-16T12:00"])
    assert database.read(FACT_READINGS).count() == 10 * 72
    assert database.read(HOURLY_SUMMARY).count() == 10 * 36


def test_report_is_idempotent(database, odd_dir, tmp_path):
    path_args = ["--data-dir", odd_dir, "--topic-dir", str(tmp_path / "topic")]
    db_args = [
        "--database",
        database.name,
        "--progress-dir",
        str(tmp_path / "progress"),
    ]
    FileTopic(path_args[-1]).store(Exports(database.spark, odd_dir).messages)
    expected = run_duckdb_query(read_duckdb_query("plans", "daily_compliance"), odd_dir)
    for _ in range(2):
        main(["report", *path_args, *db_args])
        assert_same_rows(database.read(DAILY_COMPLIANCE), expected)


def test_exports_with_same_basename_keep_separate_rejected_rows(database, tmp_path):
    database.create(FACT_READINGS)
    rejected = []
    for day in ("monday", "tuesday"):
        export_dir = tmp_path / day / "export"
        row = (None, day, None, 1.0, "°C")
        export_dir.mkdir(parents=True)
        write_rows(export_dir / "readings.parquet", READING_SCHEMA, [row])
        main(
            [
                "update",
                "merge_export",
                "--data-dir",
                str(export_dir),
                "--database",
                database.name,
            ]
        )
        rejected.append((*row, str(export_dir)))
    assert_same_rows(database.read(REJECTED_READINGS), rejected)


def test_lookup_returns_readings_in_time_range(database, tmp_path, capsys):
    seed_files(database.spark, tmp_path, days=1)
    db_args = ["--database", database.name]
    output_path = str(tmp_path / "found")
    main(["update", "store_for_lookups", "--data-dir", str(tmp_path), *db_args])
    main(
        [
            "lookup",
            *db_args,
            "--between",
            "2024-01-15T01:00",
            "2024-01-15T01:20",
            "--output",
            output_path,
        ]
    )
    assert database.spark.read.parquet(output_path).count() == 30
    assert "share_read" in capsys.readouterr().out


def test_job_accepts_only_supported_options(spark, odd_dir, tmp_path):
    args = [
        "--data-dir",
        odd_dir,
        "--output",
        str(tmp_path / "result"),
        "--matches",
        "3",
    ]
    main(
        [
            "run",
            "match_failure_curve",
            *args,
            "--curve",
            "0",
            "5",
            "0",
            "--max-shift",
            "0",
        ]
    )
    expected_df = JOBS["match_failure_curve"](spark, odd_dir, [0, 5, 0], 0, 3)
    assert_same_rows(spark.read.parquet(args[3]), expected_df)
    with pytest.raises(SystemExit, match="takes no --matches"):
        main(["run", "reporting_gaps", *args])


def test_stream_consumer_resumes_without_duplicates(database, tmp_path):
    path_args = ["--data-dir", str(tmp_path), "--topic-dir", str(tmp_path / "topic")]
    db_args = [
        "--database",
        database.name,
        "--progress-dir",
        str(tmp_path / "progress"),
    ]
    seed_files(database.spark, tmp_path, days=1)
    main(["publish", *path_args])
    for _ in range(2):
        main(["follow", "ingest_enriched", *path_args, *db_args])
    assert database.read(ENRICHED_READINGS).count() == 1_440


@pytest.mark.parametrize("job", [*UPDATES.values(), *STREAM_CONSUMERS.values()])
def test_cli_supplies_all_required_job_parameters(job):
    _, *parameters = inspect.signature(job).parameters.values()
    required = {param.name for param in parameters if param.default is param.empty}
    assert required <= {*cli.INPUT_TABLES, "export_name", "cutoff"}


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    names = [entry.split()[1] for entry in descriptions]
    assert names == [*JOBS, *UPDATES, *STREAM_CONSUMERS] and all(descriptions.values())


def test_audit_fails_when_database_is_missing(spark):
    with pytest.raises(SystemExit, match="no database absent"):
        main(["audit", "--database", "absent"])


def test_stream_requires_topic():
    with pytest.raises(SystemExit):
        main(["stream", "--data-dir", "x", "--database", "x", "--progress-dir", "x"])
