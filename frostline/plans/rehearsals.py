"""Dry runs of a refresh in a scratch database, to preview its effect on the core tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.batch import create_loaded_database, run_batch_job
from frostline.plans.star import DIM_SENSORS, FACT_READINGS, WAREHOUSE_TEMPERATURE
from frostline.sources.database import Database, Table
from frostline.sources.exports import Exports
from frostline.sources.scratch import materialize

DIM_AND_FACT_COUNTS = {"dim_rows": DIM_SENSORS, "fact_rows": FACT_READINGS}
FACT_COUNT = {"fact_rows": FACT_READINGS}


def snapshot_maxima(
    database: Database, count_tables: Mapping[str, Table], **labels: int | str
) -> DataFrame:
    """Materialize a snapshot of the stored maxima so that later runs do not change it.

    ``labels`` are prepended as literal columns. Each entry in ``count_tables`` appends a column
    with that table's row count.
    """
    snapshot = database.read(WAREHOUSE_TEMPERATURE).select(
        *(F.lit(label).alias(name) for name, label in labels.items()),
        "location",
        "max_temperature",
        *(
            database.read(table).agg(F.count("*")).scalar().alias(name)
            for name, table in count_tables.items()
        ),
    )
    return materialize(snapshot, "snapshot")


def batch_refresh_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job on the initial and then the next exports; return the maxima after each."""
    exports = Exports(spark, data_dir)
    database = create_loaded_database(exports)
    first_snapshot = snapshot_maxima(database, DIM_AND_FACT_COUNTS, run_no=1)
    run_batch_job(database, exports.path("sensors_next"), exports.path("readings_next"))
    return first_snapshot.unionByName(
        snapshot_maxima(database, DIM_AND_FACT_COUNTS, run_no=2)
    )


def batch_refresh_selected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the readings, then only the maxima; return the maxima after each refresh.

    Both refreshes receive the next exports. The first leaves the maxima stale, and the second
    joins the new readings to the old registry, which is never selected for refresh.
    """
    exports = Exports(spark, data_dir)
    database = create_loaded_database(exports)
    next_paths = (exports.path("sensors_next"), exports.path("readings_next"))
    run_batch_job(database, *next_paths, refresh=[FACT_READINGS.name])
    stale_snapshot = snapshot_maxima(database, DIM_AND_FACT_COUNTS, refresh_no=1)
    run_batch_job(database, *next_paths, refresh=[WAREHOUSE_TEMPERATURE.name])
    return stale_snapshot.unionByName(
        snapshot_maxima(database, DIM_AND_FACT_COUNTS, refresh_no=2)
    )
