"""Versioned tables with atomic writes on plain Parquet.

Spark's overwrite mode deletes the old table before writing the new one, and a retried append
duplicates rows. Every change is therefore written to a staging folder and committed with a rename::

    <location>/<layer>/<table>/v000002/<load, merge or partition>/part-*.parquet

The file system is the source of truth for tables and views, which are registered in the catalog on first
use. A new session can therefore resume after an interrupted one, with or without a metastore. Each table
supports one writer at a time. Earlier versions are retained on disk for in-flight readers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from decant.operators.columns import SchemaError
from decant.session import new_scratch_path
from decant.storage.catalog import IS_TOMBSTONE, MERGE_NUMBER, Catalog, TableVersion
from decant.storage.folders import Folder
from decant.storage.tables import LAYERS, Partitioning, Table, View

_METADATA_FILE = "_table.json"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)")
_LOAD_PREFIX = "load-"
_VIEWS = "views"


class Warehouse:
    """The raw, curated and business layers at one location, registered in the catalog as ``<prefix>_<layer>``."""

    def __init__(
        self, spark: SparkSession, location: str, prefix: str = "decant"
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, location)
        self.prefix = prefix
        self._catalog = Catalog(spark, self.root, prefix)
        self._mounted: set[Table] = set()
        self._registered: dict[Table, TableVersion] = {}
        self._published: dict[tuple[str, str], View] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared folder."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"decant_{uuid.uuid4().hex[:12]}",
        )

    @classmethod
    def attach(
        cls, spark: SparkSession, location: str, prefix: str = "decant"
    ) -> Warehouse:
        """Open an existing warehouse and register all its tables and views in the catalog for SQL access."""
        warehouse = cls(spark, location, prefix)
        for relation in [*warehouse.tables(), *warehouse.views()]:
            warehouse.read(relation)
        return warehouse

    def create_layers(self) -> None:
        """Create the raw, curated and business schemas if they do not exist."""
        for layer in LAYERS:
            self._catalog.claim_layer(layer)

    def name_of(self, relation: Table | View) -> str:
        """Return the schema-qualified name of a table or view, for use in SQL."""
        return self._catalog.name_of(relation)

    def tables(self) -> list[Table]:
        """List the tables stored in this warehouse."""

        def load_definition(table: Table) -> Table:
            version = self._stored(table)
            return Table(
                table.layer,
                table.name,
                version.partitioning,
                version.trace.toDDL(),
                version.key,
            )

        candidates = (
            Table(layer, name)
            for layer in LAYERS
            for name in (self.root / layer).names()
        )
        return [
            load_definition(table) for table in candidates if self.version_of(table)
        ]

    def views(self) -> list[View]:
        """List the views published in this warehouse."""
        view_keys = (
            (layer, name)
            for layer in LAYERS
            for name in (self.root / f"{_VIEWS}/{layer}").names()
        )
        return [
            view
            for view in (self._stored_view(*view_key) for view_key in view_keys)
            if view
        ]

    def exists(self, table: Table) -> bool:
        """Return whether the table is registered or has a stored version."""
        return table in self._registered or self.version_of(table) > 0

    def version_of(self, table: Table) -> int:
        """Return the latest version number, or 0 if there is none. Appends and merges do not increment it."""
        return max(_list_version_numbers(self._folder(table)), default=0)

    def path_of(self, table: Table) -> str:
        """Return the path containing all current files of a table without partitions or merges."""
        return self._stored(table).folder.path

    def note_of(self, table: Table) -> Any:
        """Return the custom metadata (``note``) saved when the table was last replaced."""
        return self._latest(table).note

    def loads(self, table: Table) -> list[str]:
        """List the names of the loads included in or appended to the table's current version."""
        if not self.exists(table):
            return []
        version = self._latest(table)
        appended_loads = (
            name.removeprefix(_LOAD_PREFIX)
            for name in version.folder.names()
            if name.startswith(_LOAD_PREFIX)
        )
        return [*version.included_loads, *appended_loads]

    def read(self, relation: Table | View) -> DataFrame:
        """Read the current rows of a table or published view through the catalog."""
        if isinstance(relation, Table):
            self._current(relation)
        elif published_view := self._published.get((relation.layer, relation.name)):
            self._current(published_view.source)
        elif stored_view := self._stored_view(relation.layer, relation.name):
            self._define(stored_view)
        else:
            raise LookupError(
                f"No view {relation.layer}.{relation.name} is published in {self.root.path}"
            )
        return self.spark.table(self.name_of(relation))

    def read_traced(self, table: Table) -> DataFrame:
        """Read the table with its lineage columns, which are null where the writer did not populate them."""
        return self._catalog.traced(table, self._latest(table))

    def read_loads(self, table: Table, loads: Sequence[str]) -> DataFrame:
        """Read the rows appended by the given loads, including lineage columns."""
        version = self._current(table)
        paths = (f"{version.folder.path}/{_LOAD_PREFIX}{load}" for load in loads)
        return self.spark.read.schema(version.stored_schema).parquet(*paths)

    def read_partitions(
        self, table: Table, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) and drop the partition column."""
        column = self._current(table).partitioning.column
        df = self.read(table)
        return (
            df if partitions is None else df.filter(col(column).isin(*partitions))
        ).drop(column)

    def publish(self, view: View) -> DataFrame:
        """Register and persist a view. It reflects every change to its source table, including in later sessions."""
        self._define(view)
        if self._stored_view(view.layer, view.name) != view:
            with _stage_next_version(
                self.root / f"{_VIEWS}/{view.layer}/{view.name}"
            ) as (_, metadata):
                metadata.update(
                    source=[view.source.layer, view.source.name], query=view.query
                )
        return self.spark.table(self.name_of(view))

    def mount(self, table: Table, path: str, schema: StructType) -> None:
        """Register external Parquet data as a read-only table."""
        self._register(
            table, TableVersion(0, Folder(self.spark, path), schema, StructType())
        )
        self._mounted.add(table)

    def create(self, table: Table, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists(table):
            self.reset(table, schema)

    def reset(self, table: Table, schema: StructType) -> None:
        """Truncate the table by committing an empty version with the given schema."""
        with self._new_version(table, schema):
            pass

    def replace(
        self, table: Table, df: DataFrame, note: Any = None, loads: Sequence[str] = ()
    ) -> DataFrame:
        """Atomically overwrite the table's data and schema, and return the table. ``df`` may read from it.

        A failed write leaves the previous version intact. ``note`` is any JSON value to commit together with
        the data. ``loads`` names the loads already included in ``df``, so they are not appended again.
        """
        with self._new_version(
            table, df.schema, note=note, loads=list(loads)
        ) as folder:
            if partitioning := table.partitioning:
                partitioning.gather(df).write.parquet(
                    folder.path, "append", partitioning.column
                )
            else:
                df.write.parquet(f"{folder.path}/initial")
        return self.read(table)

    def append(self, table: Table, df: DataFrame, load: str | None = None) -> DataFrame:
        """Append to an unpartitioned table, creating it if needed, and return the appended rows.

        Passing a ``load`` name makes the append idempotent: repeating it writes nothing and returns that
        load's rows. This makes an interrupted job safe to rerun.
        """
        if load is not None and not re.fullmatch(r"[\w.-]+", load, re.ASCII):
            raise ValueError(f"Not a usable name for a load: {load!r}")
        self.create(table, df.schema)
        version = self._version_for(table, df)
        if version.partitioning:
            raise ValueError(f"{table.name} is partitioned; use replace_partitions.")
        if load in version.included_loads:
            return df.select(*version.schema.names)
        target = version.folder / f"{_LOAD_PREFIX}{load or uuid.uuid4().hex}"
        if not target.exists():
            self._add(table, df, target)
        self._catalog.refresh(table, version)
        return self.spark.read.schema(version.schema).parquet(target.path)

    def merge(self, table: Table, keys_df: DataFrame, df: DataFrame) -> None:
        """Atomically delete the rows matching the distinct keys in ``keys_df`` and insert ``df``.

        Uses merge-on-read: only the new rows and one tombstone per key are written, and reads apply them
        until :meth:`compact` rewrites the table.
        """
        version = self._version_for(table, df)
        if not version.key or version.partitioning:
            raise ValueError(
                f"{table.name} cannot take merges: it needs a key and no partitions."
            )
        if not version.merges.names():
            version.merges.create()
            self._register(table, version)
        merge_number = len(version.merges.names()) + 1
        tombstones_df = keys_df.select(version.key, lit(True).alias(IS_TOMBSTONE))
        changes_df = df.withColumn(IS_TOMBSTONE, lit(False)).unionByName(
            tombstones_df, allowMissingColumns=True
        )
        self._add(
            table,
            changes_df.withColumn(MERGE_NUMBER, lit(merge_number)),
            version.merges / f"{merge_number:06d}",
        )
        self._catalog.refresh(table, version)

    def compact(
        self, table: Table, least_merges: int = 1, least_share: float = 0.0
    ) -> bool:
        """Rewrite the table with its merge log applied, and return whether compaction ran.

        Runs only if the log has at least ``least_merges`` merges and ``least_share`` of the table's bytes.
        """
        version = self._current(table)
        merge_log = version.merges
        if (
            len(merge_log.names()) < max(1, least_merges)
            or merge_log.size() < least_share * version.folder.size()
        ):
            return False
        self.replace(
            table,
            self.read_traced(table).hint("rebalance"),
            version.note,
            self.loads(table),
        )
        return True

    def replace_partitions(
        self, table: Table, partitions: Sequence[int], df: DataFrame
    ) -> None:
        """Atomically overwrite the given partitions with ``df``, leaving the others unchanged."""
        version = self._version_for(table, df)
        partitioning = version.partitioning
        target_partitions = {f"{partitioning.column}={value}" for value in partitions}
        unchanged_partitions = {
            name: path
            for name, path in version.partitions.items()
            if name not in target_partitions
        }
        with self._new_version(table, version.schema, unchanged_partitions) as folder:
            partitioning.gather(df).write.parquet(
                folder.path, "append", partitioning.column
            )
            if unexpected_partitions := sorted(
                set(_list_partition_names(folder)) - target_partitions
            ):
                raise ValueError(
                    f"Rows lie outside the partitions to replace: {unexpected_partitions}"
                )

    def superseded(self, table: Table) -> list[str]:
        """List the paths of earlier versions that are no longer referenced, for a retention job to delete."""
        folder = self._folder(table)
        version = self._stored(table)
        referenced_versions = {
            path.partition("/")[0] for path in version.partitions.values()
        }
        earlier_versions = (
            _version_name(number)
            for number in _list_version_numbers(folder)
            if number < version.number
        )
        return [
            f"{folder.path}/{name}"
            for name in earlier_versions
            if name not in referenced_versions
        ]

    def _folder(self, table: Table) -> Folder:
        return self.root / f"{table.layer}/{table.name}"

    def _add(self, table: Table, df: DataFrame, target: Folder) -> None:
        with self._folder(table).staging() as staging:
            df.write.parquet(staging.path, "append")
            staging.rename(target)

    @contextmanager
    def _new_version(
        self,
        table: Table,
        schema: StructType,
        inherited_partitions: Mapping[str, str] | None = None,
        **extra_metadata: Any,
    ) -> Iterator[Folder]:
        """Yield a staging folder and commit it as the table's next version on success."""
        self._catalog.claim_layer(table.layer)
        version_name = _version_name(self.version_of(table) + 1)
        lineage_schema = (
            StructType.fromDDL(table.trace) if table.trace else StructType()
        )
        visible_schema = StructType(
            [field for field in schema if field.name not in lineage_schema.names]
        )
        with _stage_next_version(self._folder(table)) as (staging, metadata):
            yield staging
            written_partitions = {
                partition: f"{version_name}/{partition}"
                for partition in _list_partition_names(staging)
            }
            metadata.update(
                schema=visible_schema.toNullable().jsonValue(),
                trace=lineage_schema.jsonValue(),
                key=table.key,
                partitioning=table.partitioning,
                partitions={**(inherited_partitions or {}), **written_partitions},
                **extra_metadata,
            )
        self._mounted.discard(table)
        self._register(table, self._stored(table))

    def _stored(self, table: Table) -> TableVersion:
        version_number = self.version_of(table)
        if not version_number:
            raise LookupError(
                f"No table {table.layer}.{table.name} is stored in {self.root.path}"
            )
        folder = self._folder(table) / _version_name(version_number)
        metadata = json.loads(folder.read_text(_METADATA_FILE))
        schema, lineage_schema = (
            StructType.fromJson(metadata.get(name, {"fields": []}))
            for name in ("schema", "trace")
        )
        partitioning = metadata["partitioning"] and Partitioning(
            *metadata["partitioning"]
        )
        key = metadata.get("key")
        note = metadata.get("note")
        loads = metadata.get("loads", ())
        return TableVersion(
            version_number,
            folder,
            schema,
            lineage_schema,
            key,
            partitioning,
            metadata["partitions"],
            note,
            loads,
        )

    def _stored_view(self, layer: str, name: str) -> View | None:
        folder = self.root / f"{_VIEWS}/{layer}/{name}"
        if not (version_numbers := _list_version_numbers(folder)):
            return None
        metadata = json.loads(
            (folder / _version_name(version_numbers[-1])).read_text(_METADATA_FILE)
        )
        return View(layer, name, Table(*metadata["source"]), metadata["query"])

    def _define(self, view: View) -> None:
        self._current(view.source)
        self._catalog.define_view(
            view, view.query.format(source=self.name_of(view.source))
        )
        self._published[view.layer, view.name] = view

    def _current(self, table: Table) -> TableVersion:
        if table not in self._registered:
            self._register(table, self._stored(table))
        return self._registered[table]

    def _latest(self, table: Table) -> TableVersion:
        """Return the latest version, re-registering the table if another session has committed a newer one."""
        if table not in self._mounted and self._current(
            table
        ).number != self.version_of(table):
            self._register(table, self._stored(table))
        return self._current(table)

    def _register(self, table: Table, version: TableVersion) -> None:
        self._registered.pop(table, None)
        self._catalog.point_at(table, version)
        self._registered[table] = version

    def _version_for(self, table: Table, df: DataFrame) -> TableVersion:
        """Return the latest version after validating that the table is writable and ``df`` matches its schema."""
        if table in self._mounted:
            raise ValueError(f"{table.name} is mounted for reading only.")
        version = self._latest(table)
        stored_dtypes = {
            (field.name, field.dataType.simpleString())
            for field in version.stored_schema
        }
        if not (
            set(df.dtypes) <= stored_dtypes
            and set(version.schema.names) <= set(df.columns)
        ):
            raise SchemaError(
                f"{table.name} holds {version.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        return version


@contextmanager
def _stage_next_version(folder: Folder) -> Iterator[tuple[Folder, dict[str, Any]]]:
    """Yield a staging folder and a metadata dict, and commit them together on success."""
    version_name = _version_name(max(_list_version_numbers(folder), default=0) + 1)
    metadata = {}
    with folder.staging() as staging:
        yield staging, metadata
        staging.write_text(_METADATA_FILE, json.dumps(metadata))
        staging.rename(folder / version_name)


def _list_version_numbers(folder: Folder) -> list[int]:
    return sorted(
        int(match[1])
        for match in map(_VERSION_NAME_PATTERN.fullmatch, folder.names())
        if match
    )


def _version_name(number: int) -> str:
    return f"v{number:06d}"


def _list_partition_names(folder: Folder) -> list[str]:
    return [name for name in folder.names() if "=" in name]
