"""Catalog tables on plain Parquet, with atomic commits so a failed job leaves the data intact.

Live data is never overwritten. Each table or partition alternates between two slots (blue/green):
new data is staged in the inactive slot, then committed by a single write to a small manifest file
that marks the slot as active. The catalog is synced from the manifests, so a new process can
discover existing tables without a metastore.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.sources.files import AtomicJsonFile, make_folder, list_names
from frostline.sources.reports import create_local_dataframe
from frostline.sources.scratch import new_scratch_path
from frostline.sources.settings import settings_applied

log = logging.getLogger(__name__)

TABLE_ID_KEY = "frostline.table_id"
_OTHER_SLOT = {"blue": "green", "green": "blue", None: "blue"}
_WRITES_KEY = "frostline.writes"
# Catalog table property that stores the hash of the last synced metadata.
_FOLLOWS_KEY = "frostline.follows"
# Skip the sort by partition column, which is unnecessary when each task writes one partition.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema
    )


@dataclass(frozen=True)
class Table:
    """A table definition. ``columns`` is required only to create the table before it has data.

    Tables in the same ``family`` (default: the table name) share a manifest and can be committed
    together atomically.
    """

    name: str
    comment: str
    columns: str | None = None
    partition_by: tuple[str, ...] = ()
    family: str | None = None


@dataclass(frozen=True)
class _TableMetadata:
    """A table's manifest entry. ``parts`` maps each tracked partition to its active slot."""

    comment: str
    columns: str
    folder: str
    slot: str
    partition_by: Sequence[str] = field(default_factory=list)
    parts: Mapping[str, str] | None = None
    properties: Mapping[str, str] = field(
        default_factory=lambda: {TABLE_ID_KEY: uuid.uuid4().hex}
    )
    dropped: bool = False

    def folder_of(self, part: str) -> str:
        """Return the path of a tracked partition, relative to the database folder."""
        return f"{self.folder}/slot={self.parts[part]}/{self.partition_by[0]}={part}"


class StagedChange(NamedTuple):
    """A table change that has been written but not yet committed."""

    table: Table
    entry: _TableMetadata


# Metadata last synced to the catalog, keyed by (application ID, database, table).
_registered: dict[tuple[str, str, str], _TableMetadata] = {}


@dataclass(frozen=True)
class Database:
    """A database in the session catalog. Assumes one writer at a time per table family."""

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "Database":
        """Open the database ``name`` and register its existing tables.

        If the database is not in the catalog, it is loaded from or created at ``location``. The
        location is persisted in the session's warehouse directory, which is also the default parent.
        """
        pointer = _get_pointer_file(spark, name)
        version, content = pointer.read()
        database = cls.at(spark, name, location or content.get("folder"))
        if content.get("folder") != database.folder:
            pointer.write(version + 1, {"folder": database.folder})
        return database

    @classmethod
    def at(cls, spark: SparkSession, name: str, location: str | None) -> "Database":
        """Open a database like :meth:`open`, without looking up or persisting its location."""
        location_clause = (
            f" LOCATION {_quote_literal(str(location))}" if location else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}{location_clause}")
        database = cls(spark, name)
        filenames = list_names(spark, f"{database.folder}/_tables")
        for family in {
            file.rsplit(".", 2)[0] for file in filenames if file.endswith(".json")
        }:
            database._entries(family)
        return database

    @classmethod
    def scratch(cls, spark: SparkSession, location: str | None = None) -> "Database":
        """Create a uniquely named database, by default empty and in the cluster's shared folder."""
        name = f"frostline_{uuid.uuid4().hex}"
        return cls.at(spark, name, location or new_scratch_path(spark, "database"))

    @staticmethod
    def is_known(spark: SparkSession, name: str) -> bool:
        """Return whether the database is in the catalog or was opened by an earlier process."""
        return (
            spark.catalog.databaseExists(quote_name(name))
            or _get_pointer_file(spark, name).read()[0] > 0
        )

    @cached_property
    def folder(self) -> str:
        """The database's storage location."""
        return self.spark.catalog.getDatabase(quote_name(self.name)).locationUri.rstrip(
            "/"
        )

    def qualified(self, table: Table) -> str:
        """Return the fully qualified table name, quoted for SQL."""
        return self._qualify(table.name)

    def exists(self, table: Table) -> bool:
        """Return whether the table exists."""
        return bool(self._current(table)) or self.spark.catalog.tableExists(
            self.qualified(table)
        )

    def read(self, table: Table) -> DataFrame:
        """Refresh and read the table, picking up writes from streams and other processes."""
        self._current(table)
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def location(self, table: Table) -> str:
        """Return the table's current storage location."""
        return f"{self.folder}/{self._current(table).folder}"

    def properties(self, table: Table) -> Mapping[str, str]:
        """Return the table properties. The ``TABLE_ID_KEY`` value changes on each re-creation."""
        metadata = self._current(table)
        return metadata.properties if metadata else {}

    def set_property(self, table: Table, key: str, value: str) -> None:
        """Set a table property."""
        self.commit(StagedChange(table, self._current(table)), properties={key: value})

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table):
            self.commit(self._stage_empty(table))

    def add_columns(self, table: Table, columns: str) -> None:
        """Add any missing ``columns`` to the schema without rewriting data files. New columns are
        null for existing rows. Existing columns cannot change type."""
        metadata = self._current(table)
        schema = StructType.fromDDL(metadata.columns)
        existing_types = {column.name.lower(): column.dataType for column in schema}
        for column in StructType.fromDDL(columns):
            if column.name.lower() not in existing_types:
                schema.add(column)
            elif existing_types[column.name.lower()] != column.dataType:
                raise ValueError(
                    f"{table.name} has a column {column.name} of another type"
                )
        self.commit(
            StagedChange(table, replace(metadata, columns=_schema_to_ddl(schema)))
        )

    def drop(self, table: Table) -> None:
        """Drop the table from the catalog if it exists."""
        if metadata := self._current(table):
            self.commit(StagedChange(table, replace(metadata, dropped=True)))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``, which may be derived from the same table."""
        self.commit(self.stage(table, rows))

    def stage(
        self, table: Table, rows: DataFrame, options: Mapping | None = None
    ) -> StagedChange:
        """Stage a full overwrite by writing ``rows`` to the table's inactive slot. ``options`` are
        passed to the Parquet writer."""
        metadata = self._successor(table, _schema_to_ddl(rows.schema), table.name)
        writer = rows.write.mode("overwrite").options(**options or {})
        writer.parquet(f"{self.folder}/{metadata.folder}")
        return StagedChange(table, metadata)

    def stage_split(
        self, rows: DataFrame, is_first: Column, first: Table, second: Table
    ) -> tuple[StagedChange, StagedChange]:
        """Stage two tables of the same family in a single pass, each with its declared schema."""
        metadata = self._successor(first, first.columns, first.family)
        writer = rows.withColumn("is_first", is_first).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "static").partitionBy(
            "is_first"
        ).parquet(f"{self.folder}/{metadata.folder}")

        def build_change(table: Table, partition_value: str) -> StagedChange:
            folder = f"{metadata.folder}/is_first={partition_value}"
            make_folder(self.spark, f"{self.folder}/{folder}")
            table_metadata = self._successor(table, table.columns, table.family)
            return StagedChange(
                table, replace(table_metadata, folder=folder, slot=metadata.slot)
            )

        return build_change(first, "true"), build_change(second, "false")

    def stage_partitions(
        self, table: Table, rows: DataFrame, emptied: Collection[str] = ()
    ) -> StagedChange:
        """Stage an overwrite of the partitions present in ``rows``.

        The table must have a single non-null date or integer partition column. Partitions whose
        string values are in ``emptied`` are dropped unless they receive new rows. All other
        partitions are untouched. A table stored with different partitioning is fully replaced.
        """
        (partition_col,), metadata = table.partition_by, self._current(table)
        if not self.is_partitioned(table):
            metadata = self._stage_empty(table).entry
        parts, value, observation = (
            dict(metadata.parts or {}),
            F.col(partition_col).cast("string"),
            Observation(),
        )
        blue_parts = ",".join(part for part, slot in parts.items() if slot == "blue")
        inactive_slot = F.when(
            F.array_contains(F.split(F.lit(blue_parts), ","), value), "green"
        ).otherwise("blue")
        (
            rows.select(
                *StructType.fromDDL(metadata.columns).names, inactive_slot.alias("slot")
            )
            .observe(observation, F.collect_set(value).alias("parts"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("slot", partition_col)
            .parquet(f"{self.folder}/{metadata.folder}")
        )
        written_parts = {
            part: _OTHER_SLOT[parts.get(part)]
            for part in observation.get.get("parts") or ()
        }
        parts = {
            part: slot for part, slot in parts.items() if part not in emptied
        } | written_parts
        return StagedChange(table, replace(metadata, parts=parts))

    def stage_segments(
        self,
        table: Table,
        rows: DataFrame,
        slot_prefix: str,
        dropped: Collection[str] = (),
    ) -> StagedChange:
        """Stage each task's output as a new partition, with an ID the table has never used.

        Partitions in ``dropped`` are removed. Columns missing from ``rows`` read as null. A table
        stored with different partitioning is fully replaced.
        """
        (partition_col,), metadata = table.partition_by, self._current(table)
        if not metadata or tuple(metadata.partition_by) != table.partition_by:
            metadata = self._stage_empty(table).entry
        write_id = int(metadata.properties.get(_WRITES_KEY, 0)) + 1
        slot = f"{slot_prefix}-{uuid.uuid4().hex[:12]}"
        table_columns = StructType.fromDDL(metadata.columns).names
        folder = f"{self.folder}/{metadata.folder}/slot={slot}"
        projected_df = rows.select(
            *(quote_name(name) for name in rows.columns if name in table_columns)
        )
        writer = projected_df.withColumn(
            partition_col, F.spark_partition_id() + F.lit(write_id << 32)
        ).write
        with settings_applied(rows.sparkSession, _UNSORTED_WRITE_CONF):
            writer.parquet(folder, partitionBy=partition_col)
        new_parts = (
            name.partition("=")[2]
            for name in list_names(self.spark, folder)
            if "=" in name
        )
        parts = {
            part: metadata.parts[part]
            for part in sorted({*(metadata.parts or ())} - {*dropped})
        }
        metadata = replace(
            metadata, properties={**metadata.properties, _WRITES_KEY: str(write_id)}
        )
        return StagedChange(
            table, replace(metadata, parts=parts | dict.fromkeys(new_parts, slot))
        )

    def partitions(self, table: Table) -> list[str]:
        """Return the values of the partitions committed to the manifest, as sorted strings."""
        metadata = self._current(table)
        return sorted(metadata.parts or ()) if metadata else []

    def partition_folders(self, table: Table) -> dict[str, str]:
        """Return the current location of each committed partition."""
        metadata = self._current(table)
        return {
            part: f"{self.folder}/{metadata.folder_of(part)}"
            for part in metadata.parts or ()
        }

    def is_partitioned(self, table: Table) -> bool:
        """Return whether the table is stored with its declared partition columns."""
        metadata = self._current(table)
        return bool(metadata) and tuple(metadata.partition_by) == table.partition_by

    def commit(
        self, *changes: StagedChange, properties: Mapping[str, str] | None = None
    ) -> None:
        """Atomically commit staged changes and set ``properties`` on tables of the same family."""
        (family,) = {change.table.family or change.table.name for change in changes}
        manifest = self._note(family)
        version, content = manifest.read()
        for table, metadata in changes:
            metadata = replace(
                metadata, properties={**metadata.properties, **(properties or {})}
            )
            content[table.name] = asdict(metadata)
        manifest.write(version + 1, content)
        for table, _ in changes:
            self._register(table.name, _TableMetadata(**content[table.name]))
            log.info("Committed %s", self.qualified(table))

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` in place.

        A crash can lose those partitions, so use this only for data that a rerun can reproduce.
        """
        if not table.partition_by:
            raise ValueError(f"table {table.name} has no partitions")
        name = self.qualified(table)
        rows.select(self.spark.table(name).columns).write.insertInto(
            name, overwrite=True
        )

    def _qualify(self, name: str) -> str:
        return f"{quote_name(self.name)}.{quote_name(name)}"

    def _note(self, family: str) -> AtomicJsonFile:
        return AtomicJsonFile(self.spark, f"{self.folder}/_tables/{family}")

    def _entries(self, family: str) -> dict[str, _TableMetadata]:
        """Load a family's manifest entries and sync them to the catalog."""
        entries = {
            name: _TableMetadata(**fields)
            for name, fields in self._note(family).read()[1].items()
        }
        for name, metadata in entries.items():
            self._register(name, metadata)
        return entries

    def _current(self, table: Table) -> _TableMetadata | None:
        metadata = self._entries(table.family or table.name).get(table.name)
        return metadata if metadata and not metadata.dropped else None

    def _successor(
        self, table: Table, columns: str, folder_prefix: str
    ) -> _TableMetadata:
        """Build metadata for the inactive slot, keeping the ID and properties if only data changes."""
        previous = self._entries(table.family or table.name).get(table.name)
        slot = _OTHER_SLOT[previous.slot if previous else None]
        metadata = _TableMetadata(
            table.comment, columns, f"{folder_prefix}.{slot}", slot
        )
        is_same_table = (
            previous and not previous.dropped and previous.columns == columns
        )
        return (
            replace(metadata, properties=previous.properties)
            if is_same_table
            else metadata
        )

    def _stage_empty(self, table: Table) -> StagedChange:
        columns = _schema_to_ddl(StructType.fromDDL(table.columns))
        metadata = self._successor(table, columns, table.name)
        folder = f"{self.folder}/{metadata.folder}"
        if list_names(self.spark, folder):
            writer = create_local_dataframe(self.spark, columns).write.partitionBy(
                *table.partition_by
            )
            writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
                folder
            )
        make_folder(self.spark, folder)
        return StagedChange(
            table, replace(metadata, partition_by=list(table.partition_by))
        )

    def _register(self, name: str, metadata: _TableMetadata) -> None:
        cache_key = (self.spark.sparkContext.applicationId, self.name, name)
        if _registered.get(cache_key) == metadata:
            return
        # Evict the cache entry first so an interrupted sync restarts from scratch on the next call.
        previous = _registered.pop(cache_key, None)
        table = self._qualify(name)
        folder = f"{self.folder}/{metadata.folder}"
        digest = hashlib.sha256(
            json.dumps(asdict(metadata), sort_keys=True).encode()
        ).hexdigest()
        # Don't recreate an up-to-date table: readers of a shared catalog would briefly lose it.
        if previous is None and self._follows(table) == digest:
            _registered[cache_key] = metadata
            return
        location_fields = (
            {"folder": metadata.folder, "slot": metadata.slot}
            if not metadata.partition_by
            else {}
        )
        mutable_fields = {"parts": metadata.parts, "properties": metadata.properties}
        if (
            previous is None
            or replace(previous, **location_fields, **mutable_fields) != metadata
        ):
            self._declare(table, metadata, folder)
            previous = None
        elif previous.folder != metadata.folder:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(folder)}")
        if metadata.parts is not None and not metadata.dropped:
            self._point_partitions(table, metadata, previous and previous.parts or {})
        if not metadata.dropped:
            self.spark.sql(
                f"ALTER TABLE {table} SET TBLPROPERTIES ('{_FOLLOWS_KEY}' = '{digest}')"
            )
        _registered[cache_key] = metadata

    def _follows(self, table: str) -> str | None:
        if not self.spark.catalog.tableExists(table):
            return None
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
            _FOLLOWS_KEY
        )

    def _declare(self, table: str, metadata: _TableMetadata, folder: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        if metadata.dropped:
            return
        partition_clause = ""
        if metadata.partition_by:
            partition_cols = ", ".join(map(quote_name, metadata.partition_by))
            partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_cols})"
        self.spark.sql(
            f"CREATE TABLE {table} ({metadata.columns}) USING parquet {partition_clause} "
            f"LOCATION {_quote_literal(folder)} COMMENT {_quote_literal(metadata.comment)}"
        )
        if (
            metadata.partition_by
            and metadata.parts is None
            and list_names(self.spark, folder)
        ):
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def _point_partitions(
        self, table: str, metadata: _TableMetadata, previous_parts: Mapping[str, str]
    ) -> None:
        (partition_col,) = metadata.partition_by

        def format_partition(part: str) -> str:
            return f"PARTITION ({quote_name(partition_col)} = {_quote_literal(part)})"

        def format_location(part: str) -> str:
            return "LOCATION " + _quote_literal(
                f"{self.folder}/{metadata.folder_of(part)}"
            )

        if drop_specs := [
            format_partition(part)
            for part in previous_parts
            if part not in metadata.parts
        ]:
            self.spark.sql(f"ALTER TABLE {table} DROP {', '.join(drop_specs)}")
        if add_specs := [
            f"{format_partition(p)} {format_location(p)}"
            for p in metadata.parts
            if p not in previous_parts
        ]:
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(add_specs)}")
        for part, slot in metadata.parts.items():
            if previous_parts.get(part, slot) != slot:
                self.spark.sql(
                    f"ALTER TABLE {table} {format_partition(part)} SET {format_location(part)}"
                )


def _get_pointer_file(spark: SparkSession, name: str) -> AtomicJsonFile:
    return AtomicJsonFile(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/_frostline/{name.lower()}"
    )


def collect_partition_values(rows: DataFrame, table: Table) -> list[str]:
    """Collect the distinct values of the table's partition column in ``rows``, as sorted strings.

    For daily and hourly partitions, the time range bounds how many values reach the driver.
    """
    values_df = rows.select(F.col(table.partition_by[0]).cast("string")).distinct()
    return sorted(value for (value,) in values_df.collect())


def is_in_partitions(table: Table, values: Collection[str]) -> Column:
    """Build a partition-pruning predicate that matches only the given partition values."""
    literals = ", ".join(map(_quote_literal, values)) or "NULL"
    predicate = F.expr(
        f"CAST({quote_name(table.partition_by[0])} AS STRING) IN ({literals})"
    )
    return F.coalesce(predicate, F.lit(False))
