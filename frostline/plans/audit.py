"""Post-run database audit: table listing, row counts and sample rows."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.plans.batch import create_loaded_database
from frostline.sources.database import Database, Table, quote_name
from frostline.sources.exports import Exports
from frostline.sources.reports import create_local_dataframe


def list_stored_tables(spark: SparkSession, database_name: str) -> list[Table]:
    """List the database's tables with their comments, excluding views."""
    return [
        Table(entry.name, entry.description)
        for entry in spark.catalog.listTables(quote_name(database_name))
        if not entry.isTemporary and entry.tableType != "VIEW"
    ]


def audit_database(spark: SparkSession, database_name: str) -> DataFrame:
    """Return the name, comment and exact row count of each stored table, ordered by name."""

    def audit_table(table: Table, df: DataFrame) -> DataFrame:
        return df.agg(
            F.lit(table.name), F.lit(table.comment).cast("string"), F.count("*")
        )

    schema = "table_name STRING, table_comment STRING, row_count BIGINT"
    return _union_table_reports(spark, database_name, schema, audit_table).orderBy(
        "table_name"
    )


def preview_database(
    spark: SparkSession, database_name: str, row_count: int = 2
) -> DataFrame:
    """Return up to ``row_count`` arbitrary rows per table as untruncated JSON, including nulls."""

    def preview_table(table: Table, df: DataFrame) -> DataFrame:
        row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
        return (
            df.limit(row_count)
            .agg(F.collect_list(row_json).alias("shown"))
            .select(F.posexplode("shown").alias("position", "row_json"))
            .select(F.lit(table.name), F.col("position") + 1, "row_json")
        )

    schema = "table_name STRING, preview_no INT, row_json STRING"
    return _union_table_reports(spark, database_name, schema, preview_table).orderBy(
        "table_name", "preview_no"
    )


def _union_table_reports(
    spark: SparkSession,
    database_name: str,
    schema: str,
    build_report: Callable[[Table, DataFrame], DataFrame],
) -> DataFrame:
    """Union the per-table reports into one query so that Spark scans the tables in parallel."""
    database = Database(spark, database_name)
    reports = (
        build_report(table, database.read(table))
        for table in list_stored_tables(spark, database_name)
    )
    return reduce(DataFrame.union, reports, create_local_dataframe(spark, schema))


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job in a new database and list its tables with comments and row counts."""
    return audit_database(spark, create_loaded_database(Exports(spark, data_dir)).name)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job in a new database and return two sample rows from each table."""
    return preview_database(
        spark, create_loaded_database(Exports(spark, data_dir)).name
    )
