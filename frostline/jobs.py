"""Registry of the jobs exposed by the CLI, keyed by name.

``JOBS`` require only a SparkSession and a data directory, and return their result as a DataFrame.
Their intermediate tables go to a new database in the cluster's shared directory. ``UPDATES`` and
``STREAM_CONSUMERS`` do the same work on a persistent database, from an export or a live topic.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from frostline.analytics import (
    availability,
    episodes,
    locations,
    outages,
    series,
    shapes,
    sketches,
    spread,
)
from frostline.learning import (
    calibration,
    clustering,
    faults,
    forecast,
    neighbours,
    zones,
)
from frostline.plans import (
    audit,
    batch,
    compliance,
    compression,
    daily,
    enrichment,
    lookups,
    registry,
    retention,
    segments,
    upserts,
)
from frostline.plans import rehearsals as batch_rehearsals
from frostline.quality import (
    cleaning,
    maxima,
    profiling,
    registry_checks,
    sampling,
    topic_checks,
)
from frostline.sources import landing
from frostline.streaming import (
    alerts,
    auditing,
    compaction,
    continuity,
    escalation,
    ingestion,
    maintenance,
    pairing,
    reprocessing,
    sensor_state,
    shifts,
    warehouse,
    warming,
    windows,
)
from frostline.streaming import rehearsals as stream_rehearsals

Job = Callable[[SparkSession, str], DataFrame]

LANDING = (
    landing.land_batch_files,
    landing.land_sensors_if_absent,
    landing.publish_readings,
)
BATCH_TABLES = (
    batch.batch_warehouse_temperature,
    batch.batch_warehouse_temperature_sql,
    batch_rehearsals.batch_refresh_overwrite,
    batch_rehearsals.batch_refresh_selected,
    audit.table_audit,
    audit.table_preview,
    enrichment.enrich_readings,
    upserts.dedupe_readings,
    upserts.upsert_readings,
    registry.merge_sensor_changes,
    registry.sensor_placement_history,
    registry.max_temperature_by_placement,
    daily.incremental_daily_maximum,
    daily.archive_readings_by_day,
    retention.retire_old_readings,
    compression.compress_sensor_history,
    lookups.trace_suspect_reading,
    compliance.daily_compliance_report,
)
STREAMING = (
    warehouse.stream_warehouse_temperature,
    warehouse.stream_warehouse_temperature_sql,
    stream_rehearsals.stream_history_after_expiry,
    stream_rehearsals.stream_full_refresh,
    stream_rehearsals.stream_refresh_after_sensor_move,
    stream_rehearsals.resume_and_audit_across_processes,
    ingestion.stream_ingest_readings,
    ingestion.stream_add_payload_fields,
    ingestion.stream_enrich_readings,
    ingestion.stream_quarantine_messages,
    ingestion.stream_drop_redeliveries,
    ingestion.stream_backfill_then_follow,
    continuity.stream_ingest_from_broker,
    compaction.compact_streaming_readings,
    maintenance.maintain_streaming_history,
    reprocessing.reprocess_quarantined_messages,
    auditing.stream_progress_audit,
    windows.stream_hourly_temperature,
    windows.stream_sliding_maximum_on_time,
    sensor_state.stream_latest_per_sensor,
    sensor_state.stream_reporting_sessions,
    alerts.stream_range_alerts,
    alerts.stream_live_silence_alerts,
    pairing.stream_warm_readings_with_humidity,
    shifts.stream_temperature_shifts,
    warming.stream_warming_rates,
    escalation.stream_unrecovered_breaches,
)
QUALITY = (
    cleaning.validate_readings,
    cleaning.standardize_readings,
    cleaning.assign_missing_reading_ids,
    profiling.profile_readings,
    profiling.outlier_readings,
    maxima.trusted_max_temperature,
    registry_checks.repair_sensor_ids,
    registry_checks.sensor_type_audit,
    registry_checks.sensor_export_diff,
    topic_checks.payload_field_census,
    topic_checks.topic_offset_gaps,
    topic_checks.reading_lateness,
    topic_checks.reconcile_file_and_topic,
    sampling.sample_readings_per_sensor,
    sampling.plan_spot_checks,
)
ANALYTICS = (
    availability.reading_schedule_grid,
    availability.sensor_last_seen,
    availability.reporting_gaps,
    availability.location_blind_spots,
    locations.location_climate_statistics,
    locations.daily_temperature_rollup,
    locations.warmest_sensors_per_location,
    locations.mean_kinetic_temperature,
    locations.hourly_climate_and_dew_point,
    locations.humidity_at_temperature_reading,
    episodes.temperature_excursions,
    episodes.location_incidents,
    episodes.stuck_sensor_runs,
    outages.excursions_during_outages,
    spread.warm_up_spread,
    shapes.match_failure_curve,
    shapes.temperature_cycles,
    series.daily_time_in_range,
    series.rolling_hour_temperature,
    series.smoothed_temperature,
    series.resample_temperature,
    sketches.approx_temperature_quantiles,
    sketches.approx_daily_distinct_counts,
    sketches.approx_chatty_sensors,
)
LEARNING = (
    calibration.sensor_drift,
    calibration.calibrate_sensor_offsets,
    zones.thermal_zones,
    clustering.cluster_sensor_behaviour,
    forecast.forecast_location_temperature,
    faults.classify_faulty_sensors,
    neighbours.score_reading_anomalies,
)


def _index_by_name(*jobs: Callable) -> dict[str, Callable]:
    return {job.__name__: job for job in jobs}


JOBS: dict[str, Job] = _index_by_name(
    *LANDING, *BATCH_TABLES, *STREAMING, *QUALITY, *ANALYTICS, *LEARNING
)
UPDATES = _index_by_name(
    upserts.merge_export,
    registry.apply_changes,
    daily.update_daily_maximum,
    segments.append_export,
    retention.retire_readings,
    compaction.compact_readings,
    maintenance.maintain_history,
    reprocessing.reprocess_quarantine,
    compression.compress_history,
    lookups.store_for_lookups,
    cleaning.store_validated,
    cleaning.store_with_ids,
)
STREAM_CONSUMERS = _index_by_name(
    ingestion.ingest_readings,
    ingestion.ingest_enriched,
    ingestion.ingest_with_quarantine,
    ingestion.ingest_without_redeliveries,
    ingestion.backfill_and_follow,
    continuity.ingest_without_gaps,
    compaction.ingest_and_compact,
    windows.track_hourly_temperature,
    windows.track_sliding_maximum,
    sensor_state.track_latest_readings,
    sensor_state.track_sessions,
    alerts.raise_range_alerts,
    alerts.raise_silence_alerts,
    pairing.pair_warm_with_humidity,
    shifts.detect_shifts,
    warming.publish_warming_rates,
    escalation.escalate_breaches,
    auditing.run_audited_job,
)
