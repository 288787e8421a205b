"""Test that query plans stay scalable: pruned scans, few passes and no Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrame

from frostline.jobs import JOBS
from frostline.operators import joins
from frostline.plans.star import max_temperature_by_location
from frostline.sources import scratch
from frostline.sources.exports import Exports

# Maximum number of times each job's final plan may scan its largest input.
SCAN_LIMITS = {
    "enrich_readings": 1,
    "standardize_readings": 1,
    "profile_readings": 1,
    "reading_lateness": 1,
    "reading_schedule_grid": 1,
    "reporting_gaps": 1,
    "location_blind_spots": 1,
    "trusted_max_temperature": 1,
    "daily_temperature_rollup": 1,
    "temperature_excursions": 1,
    "stuck_sensor_runs": 1,
    "rolling_hour_temperature": 1,
    "smoothed_temperature": 1,
    "resample_temperature": 1,
    "daily_time_in_range": 1,
    "outlier_readings": 1,
    "location_climate_statistics": 1,
    "humidity_at_temperature_reading": 1,
}
# Expected scan counts across all plans of jobs that materialize intermediate results for reuse.
STAGED_SCANS = {
    "excursions_during_outages": 2,
    "warm_up_spread": 1,
    "match_failure_curve": 1,
    "temperature_cycles": 1,
}


@pytest.fixture
def planner(spark):
    """Return a session that disables AQE, plans for large inputs and prints untruncated plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_max_temperature_prunes_columns_and_aggregates_before_join(
    planner, odd_dir, capsys
):
    exports = Exports(planner, odd_dir)
    plan = get_query_plan(
        max_temperature_by_location(exports.readings, exports.sensors), capsys
    )

    assert "EqualTo(sensor_type,temperature)" in plan
    assert "ReadSchema: struct<sensor_id:string,value:double>" in plan
    assert re.search(r"Join.*partial_max\(value.*readings\.parquet", plan, re.DOTALL)


@pytest.mark.parametrize("job", SCAN_LIMITS)
def test_job_avoids_python_udfs_and_stays_within_scan_limit(
    planner, odd_dir, capsys, job
):
    plan = get_query_plan(JOBS[job](planner, odd_dir), capsys)

    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan)
    scans = re.findall(r"FileScan.*/(?:readings|reading_messages)\.parquet", plan)
    assert 1 <= len(scans) <= SCAN_LIMITS[job]


@pytest.mark.parametrize("job", STAGED_SCANS)
def test_staged_job_avoids_python_udfs_and_has_expected_scan_count(
    planner, odd_dir, capsys, monkeypatch, job
):
    def explain_and_store(df, *args):
        df.explain()
        return original_store(df, *args)

    original_store = scratch._store
    monkeypatch.setattr(scratch, "_store", explain_and_store)
    plans = get_query_plan(JOBS[job](planner, odd_dir), capsys)

    assert not re.search("Cartesian|NestedLoop|Broadcast|Python|Pandas", plans)
    assert len(re.findall(r"FileScan.*/readings\.parquet", plans)) == STAGED_SCANS[job]


def test_registry_too_large_to_broadcast_uses_salted_shuffle_join(
    planner, odd_dir, capsys, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    plan = get_query_plan(JOBS["enrich_readings"](planner, odd_dir), capsys)
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(sensor_id#\d+, _salt", plan
    )


@pytest.mark.parametrize("job", ["reading_schedule_grid", "location_blind_spots"])
def test_single_week_report_pushes_down_timestamp_filters(
    planner, odd_dir, capsys, job
):
    filters = re.findall(
        r"PushedFilters: \[(.*?)\]", get_query_plan(JOBS[job](planner, odd_dir), capsys)
    )
    assert any("GreaterThanOrEqual(timestamp,2025-03-2" in pushed for pushed in filters)
    assert any("LessThanOrEqual(timestamp,2025-04-01" in pushed for pushed in filters)


def test_payloads_and_timestamps_are_parsed_once(planner, odd_dir, capsys):
    plan = get_query_plan(JOBS["reading_lateness"](planner, odd_dir), capsys)
    assert plan.count("from_json(") == plan.count("as timestamp)") == 1
