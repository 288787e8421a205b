"""Compare every job that can be expressed in plain SQL with its DuckDB reference query."""

from importlib import resources

import pytest

from frostline.jobs import JOBS
from frostline.sql_files import read_duckdb_query
from tests.helpers import assert_same_rows, run_duckdb_query

STATEMENTS = {
    "batch_warehouse_temperature": ("plans", "max_temperature_by_location"),
    "batch_warehouse_temperature_sql": ("plans", "max_temperature_by_location"),
    "batch_refresh_overwrite": ("plans", "maxima_after_overwrite"),
    "batch_refresh_selected": ("plans", "maxima_after_selected_refresh"),
    "table_audit": ("plans", "core_table_row_counts"),
    "enrich_readings": ("plans", "enriched_readings"),
    "dedupe_readings": ("plans", "deduplicated_readings"),
    "upsert_readings": ("plans", "merged_readings"),
    "merge_sensor_changes": ("plans", "current_sensors"),
    "sensor_placement_history": ("plans", "placement_versions"),
    "max_temperature_by_placement": ("plans", "max_temperature_as_placed"),
    "incremental_daily_maximum": ("plans", "daily_maximum_of_both_exports"),
    "archive_readings_by_day": ("plans", "archive_manifest"),
    "retire_old_readings": ("plans", "reading_tiers"),
    "daily_compliance_report": ("plans", "daily_compliance"),
    "resume_and_audit_across_processes": ("streaming", "row_counts_per_run"),
    "stream_add_payload_fields": ("streaming", "widened_messages"),
    "land_batch_files": ("sources", "delivery_row_counts"),
    "land_sensors_if_absent": ("sources", "first_offered_sensors"),
    "stream_warehouse_temperature": ("streaming", "max_temperature_of_messages"),
    "stream_warehouse_temperature_sql": ("streaming", "max_temperature_of_messages"),
    "stream_ingest_readings": ("streaming", "decoded_messages"),
    "stream_history_after_expiry": ("streaming", "maxima_around_expiry"),
    "stream_full_refresh": ("streaming", "maxima_after_full_refresh"),
    "stream_refresh_after_sensor_move": ("streaming", "maxima_around_sensor_move"),
    "stream_ingest_from_broker": ("streaming", "offset_account"),
    "stream_enrich_readings": ("streaming", "enriched_messages"),
    "stream_quarantine_messages": ("streaming", "rejected_messages"),
    "stream_drop_redeliveries": ("streaming", "distinct_messages"),
    "stream_hourly_temperature": ("streaming", "hourly_temperature"),
    "stream_sliding_maximum_on_time": ("streaming", "sliding_maximum"),
    "stream_latest_per_sensor": ("streaming", "latest_per_sensor"),
    "stream_range_alerts": ("streaming", "range_alerts"),
    "stream_reporting_sessions": ("streaming", "reporting_sessions"),
    "stream_warm_readings_with_humidity": ("streaming", "warm_humidity_pairs"),
    "stream_backfill_then_follow": ("streaming", "history_then_messages"),
    "stream_live_silence_alerts": ("streaming", "silence_alerts"),
    "repair_sensor_ids": ("quality", "unlisted_sensor_ids"),
    "validate_readings": ("quality", "reading_verdicts"),
    "sensor_export_diff": ("quality", "registry_differences"),
    "reconcile_file_and_topic": ("quality", "file_and_topic_agreement"),
    "sensor_type_audit": ("quality", "sensor_type_audit"),
    "profile_readings": ("quality", "column_profile"),
    "payload_field_census": ("quality", "payload_field_census"),
    "topic_offset_gaps": ("quality", "offset_gaps"),
    "reading_lateness": ("quality", "lateness_per_sensor"),
    "outlier_readings": ("quality", "outlier_readings"),
    "trusted_max_temperature": ("quality", "trusted_maxima"),
    "reading_schedule_grid": ("analytics", "schedule_grid"),
    "sensor_last_seen": ("analytics", "last_seen"),
    "reporting_gaps": ("analytics", "reporting_gaps"),
    "location_blind_spots": ("analytics", "blind_spots"),
    "location_climate_statistics": ("analytics", "climate_statistics"),
    "daily_temperature_rollup": ("analytics", "temperature_rollup"),
    "warmest_sensors_per_location": ("analytics", "warmest_sensors"),
    "temperature_excursions": ("analytics", "temperature_excursions"),
    "location_incidents": ("analytics", "location_incidents"),
    "daily_time_in_range": ("analytics", "time_in_range"),
    "mean_kinetic_temperature": ("analytics", "daily_kinetic_temperature"),
    "hourly_climate_and_dew_point": ("analytics", "hourly_climate"),
    "rolling_hour_temperature": ("analytics", "trailing_hour_statistics"),
    "resample_temperature": ("analytics", "resampled_temperature"),
    "stuck_sensor_runs": ("analytics", "stuck_runs"),
    "humidity_at_temperature_reading": ("analytics", "latest_humidity"),
    "sensor_drift": ("learning", "sensor_drift"),
    "thermal_zones": ("learning", "thermal_zones"),
    "excursions_during_outages": ("analytics", "unconfirmed_excursions"),
    "stream_temperature_shifts": ("streaming", "temperature_shifts"),
    "stream_warming_rates": ("streaming", "warming_rates"),
    "stream_unrecovered_breaches": ("streaming", "unrecovered_breaches"),
    "trace_suspect_reading": ("plans", "suspect_trace"),
    "warm_up_spread": ("analytics", "warm_up_origins"),
    "maintain_streaming_history": ("streaming", "maxima_through_maintenance"),
}
# This query covers all of the job's columns except the state size.
PROGRESS_STATEMENT = ("streaming", "progress_per_partition")


@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(spark, odd_dir, job):
    expected = run_duckdb_query(read_duckdb_query(*STATEMENTS[job]), odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[job](spark, odd_dir), expected)


def test_progress_audit_matches_reference_sql(spark, odd_dir):
    audit_df = JOBS["stream_progress_audit"](spark, odd_dir)
    expected = run_duckdb_query(read_duckdb_query(*PROGRESS_STATEMENT), odd_dir)
    assert_same_rows(audit_df.filter("state_bytes > 0").drop("state_bytes"), expected)


def test_every_reference_query_is_compared_with_a_job():
    packaged_queries = {
        (package, file.name.removesuffix(".sql"))
        for package in (
            "analytics",
            "learning",
            "plans",
            "quality",
            "sources",
            "streaming",
        )
        for file in resources.files(f"frostline.{package}")
        .joinpath("duckdb_sql")
        .iterdir()
    }
    assert packaged_queries - {("sources", "shared_views")} == {
        *STATEMENTS.values(),
        PROGRESS_STATEMENT,
    }
