"""Register warehouse tables in the Spark catalog.

Each version is a separate external table, exposed through a view with the table's name. Switching
to a new version therefore takes a single statement, and the name always resolves.
"""

import hashlib
import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from decant.functions.rules import sql_string_literal
from decant.storage.folders import Folder
from decant.storage.tables import LAYERS, Partitioning, Table, View

# Merged rows carry a merge sequence number. A tombstone hides rows with the same key written before its merge.
MERGE_NUMBER = "_merge"
IS_TOMBSTONE = "_is_tombstone"


class TableVersion(NamedTuple):
    """Metadata for a table version. ``partitions`` maps names to folders, which may be in an earlier version."""

    number: int
    folder: Folder
    schema: StructType
    trace: StructType
    key: str | None = None
    partitioning: Partitioning | None = None
    partitions: Mapping[str, str] = {}
    note: Any = None
    included_loads: Sequence[str] = ()

    @property
    def stored_schema(self) -> StructType:
        """The physical schema: visible columns followed by the lineage (``trace``) columns."""
        return StructType([*self.schema, *self.trace])

    @property
    def merges(self) -> Folder:
        """The merge log folder. The leading underscore excludes it from scans of the version's base files."""
        return self.folder / "_merges/log"


class Catalog:
    """Manages the ``<prefix>_<layer>`` schemas, which are owned exclusively by the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: Folder, prefix: str) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", prefix, re.ASCII):
            raise ValueError(f"Not a usable prefix for schema names: {prefix!r}")
        self._spark = spark
        self._root = root
        self._prefix = prefix
        self._layers: set[str] = set()

    def name_of(self, relation: Table | View) -> str:
        """Return the schema-qualified name of a table or view."""
        return f"{self._prefix}_{relation.layer}.{relation.name}"

    def claim_layer(self, layer: str) -> None:
        """Create a layer's schema if needed. Raise ValueError if it already exists at another location."""
        if layer in self._layers:
            return
        schema = f"{self._prefix}_{layer}"
        location = f"{self._root.path}/{layer}"
        if not self._spark.catalog.databaseExists(schema):
            clauses = f"COMMENT {sql_string_literal(LAYERS[layer])} LOCATION {sql_string_literal(location)}"
            self._spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {clauses}")
        else:
            existing_uri = self._spark.catalog.getDatabase(schema).locationUri
            if location not in (
                Folder(self._spark, path).path
                for path in (existing_uri, unquote(existing_uri))
            ):
                raise ValueError(
                    f"The schema {schema} belongs to {existing_uri}, not to {location}; choose another prefix."
                )
        self._layers.add(layer)

    def define_view(self, relation: Table | View, query: str) -> bool:
        """Create or alter the relation's view in a single statement. Return whether it already existed."""
        self.claim_layer(relation.layer)
        name = self.name_of(relation)
        exists = self._spark.catalog.tableExists(name)
        if exists and self._spark.catalog.getTable(name).tableType != "VIEW":
            raise ValueError(
                f"{name} is in the catalog, but is not a name of a warehouse; choose another prefix."
            )
        self._spark.sql(f"{'ALTER' if exists else 'CREATE'} VIEW {name} AS {query}")
        return exists

    def point_at(self, table: Table, version: TableVersion) -> None:
        """Point the table's view at ``version``, then drop other versions from the catalog."""
        self.claim_layer(table.layer)
        versioned_name = self._entry(table, version)
        columns_ddl = version.stored_schema.toDDL()
        self._create_external(
            versioned_name, columns_ddl, version.folder, version.partitioning
        )
        if version.partitions:
            table_path = version.folder.path.rpartition("/")[0]
            partitions = version.partitions.items()
            clauses = (
                f"PARTITION ({name}) LOCATION {sql_string_literal(f'{table_path}/{path}')}"
                for name, path in partitions
            )
            self._spark.sql(
                f"ALTER TABLE {versioned_name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
        if _has_merges(version):
            columns_ddl = f"{columns_ddl}, {MERGE_NUMBER} int, {IS_TOMBSTONE} boolean"
            self._create_external(
                f"{versioned_name}_merges", columns_ddl, version.merges, None
            )
        if self.define_view(table, self._select(table, version, version.schema)):
            self.refresh(table, version)
            tables_df = self._spark.sql(
                f"SHOW TABLES IN {self._prefix}_{table.layer} LIKE '{table.name}__v*'"
            )
            for name in (
                f"{row.namespace}.{row.tableName}" for row in tables_df.collect()
            ):
                if not name.lower().startswith(versioned_name.lower()):
                    self._spark.sql(f"DROP TABLE IF EXISTS {name}")

    def refresh(self, table: Table, version: TableVersion) -> None:
        """Refresh cached metadata so the session sees files added to a version."""
        self._spark.catalog.refreshTable(self._entry(table, version))
        if _has_merges(version):
            self._spark.catalog.refreshTable(f"{self._entry(table, version)}_merges")

    def traced(self, table: Table, version: TableVersion) -> DataFrame:
        """Read a table version, including its lineage columns."""
        return self._spark.sql(self._select(table, version, version.stored_schema))

    def _entry(self, table: Table, version: TableVersion) -> str:
        signature = f"{version.folder.path} {version.stored_schema.json()} {sorted(version.partitions.items())}"
        return f"{self.name_of(table)}__v{version.number}_{hashlib.sha256(signature.encode()).hexdigest()[:8]}"

    def _create_external(
        self,
        name: str,
        columns_ddl: str,
        folder: Folder,
        partitioning: Partitioning | None,
    ) -> None:
        layout_clause = (
            f"PARTITIONED BY ({partitioning.column} INT)"
            if partitioning
            else "OPTIONS (recursiveFileLookup true)"
        )
        location = sql_string_literal(folder.path)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet {layout_clause} LOCATION {location}"
        )

    def _select(self, table: Table, version: TableVersion, schema: StructType) -> str:
        versioned_name = self._entry(table, version)
        output_columns = _quote_identifiers(
            [
                *schema.names,
                *([version.partitioning.column] if version.partitioning else []),
            ]
        )
        if not _has_merges(version):
            return f"SELECT {output_columns} FROM {versioned_name}"
        stored_columns = _quote_identifiers(version.stored_schema.names)
        return f"""
            SELECT {output_columns}
            FROM (
                SELECT {stored_columns}, 0 AS {MERGE_NUMBER} FROM {versioned_name}
                UNION ALL
                SELECT {stored_columns}, {MERGE_NUMBER} FROM {versioned_name}_merges WHERE NOT {IS_TOMBSTONE}
            ) AS stored
            ANTI JOIN {versioned_name}_merges AS later
            ON later.{IS_TOMBSTONE}
                AND later.{version.key} = stored.{version.key}
                AND later.{MERGE_NUMBER} > stored.{MERGE_NUMBER}"""


def _has_merges(version: TableVersion) -> bool:
    return bool(version.key) and version.merges.exists()


def _quote_identifiers(names: list[str]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)
