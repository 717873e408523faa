"""Stored tables and views registered in the Spark catalog, so SQL clients can query them by name."""

import hashlib
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.functions.sql_text import sql_string
from adtally.scaling.sieve import Sieve
from adtally.sources.filesystem import Folder
from adtally.sources.incremental import DELETED, RELEASE, IncrementalStore, layer_schema
from adtally.sources.store import TableFiles, Tables


class Warehouse(IncrementalStore):
    """A store whose tables are registered in a catalog database.

    Each table folder is an external table, and the unversioned table name is a view of the published version.
    Reporting views are pinned to the versions of one release, so a query never joins new dimensions to a stale
    fact table. Opening a warehouse registers its latest release, which also recovers from an interrupted publish.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        super().__init__(spark, location)
        self.database = (
            database
            or f"adtally_{hashlib.sha256(self.location.encode()).hexdigest()[:16]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {sql_string(self.path('_catalog'))}"
        )
        self._registered: set[str] = set()
        self._expose(self.tables)

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def recreate(self, name: str, schema: StructType) -> TableFiles:
        """Create an empty table with the given schema. It replaces the previous version once published."""
        files = self.new_version(name, schema)
        Folder(self.spark, self.path(files.folder)).create()
        self._external_table(files)
        return files

    def insert(self, files: TableFiles, df: DataFrame) -> None:
        """Insert into a recreated table, matching columns by name. Columns missing from ``df`` are set to null."""
        table = self._external_table(files)
        columns = [
            name if name in df.columns else F.lit(None).alias(name)
            for name in self.spark.table(table).columns
        ]
        df.select(*columns).write.insertInto(table)

    def table(self, name: str) -> DataFrame:
        """Read a published table or view through the catalog."""
        return self.spark.table(self.qualified(name))

    def publish(
        self, tables: Tables, views: Mapping[str, str] | None = None, **notes: Any
    ) -> None:
        """Publish tables and create or replace ``views``, given as SQL templates with ``{name}`` table placeholders."""
        super().publish(
            tables, views={**self.notes.get("views", {}), **(views or {})}, **notes
        )
        self._expose(tables)

    def _external_table(self, files: TableFiles) -> str:
        # Schema evolution can add columns, so a folder is registered as a separate table for each schema.
        schema_hash = hashlib.sha256(files.schema.encode()).hexdigest()[:6]
        table = self.qualified(re.sub(r"\W", "_", f"{files.folder}_{schema_hash}"))
        if table not in self._registered:
            partition_clause = (
                f"PARTITIONED BY ({', '.join(files.partition_by)})"
                if files.partition_by
                else ""
            )
            storage_clause = f"USING parquet {partition_clause} LOCATION {sql_string(self.path(files.folder))}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({files.schema}) {storage_clause}"
            )
            if partition_clause:
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
            self._registered.add(table)
        return table

    def _relation(self, files: TableFiles) -> str:
        """Build the SQL equivalent of ``read``."""
        base_sql = self._external_table(files)
        if not files.layers:
            return base_sql
        layers = [
            self._external_table(TableFiles(folder, layer_schema(files)))
            for folder in files.layers
        ]
        changes_sql = (
            f"({' UNION ALL '.join(f'SELECT * FROM {layer}' for layer in layers)})"
        )
        if files.key:
            base_sql = self._unchanged_relation(base_sql, changes_sql, files)
            latest_sql = f"SELECT max_by(struct(*), {RELEASE}) AS newest FROM {changes_sql} GROUP BY {', '.join(files.key)}"
            changes_sql = (
                f"(SELECT newest.* FROM ({latest_sql}))"
                if len(layers) > 1
                else changes_sql
            )
        upserts_sql = f"SELECT * EXCEPT ({DELETED}, {RELEASE}) FROM {changes_sql} WHERE NOT {DELETED}"
        return f"(SELECT * FROM {base_sql} UNION ALL {upserts_sql})"

    def _unchanged_relation(
        self, base_sql: str, changes_sql: str, files: TableFiles
    ) -> str:
        """Build the SQL equivalent of ``_unchanged``."""
        changed_keys = self._changed_keys(files)
        join_condition = " AND ".join(
            f"base.{column} <=> changed.{column}" for column in files.key
        )
        join_clause = (
            f"AS base LEFT ANTI JOIN {changes_sql} AS changed ON {join_condition}"
        )
        if changed_keys.fits_broadcast:
            return f"(SELECT /*+ BROADCAST(changed) */ * FROM {base_sql} {join_clause})"
        candidates_sql, unchanged_sql = Sieve.of_stored(changed_keys.table).split_sql(
            base_sql, changes_sql
        )
        return f"({unchanged_sql} UNION ALL SELECT /*+ MERGE(changed) */ * FROM {candidates_sql} {join_clause})"

    def _expose(self, changed_tables: Tables) -> None:
        relations = {name: self._relation(files) for name, files in self.tables.items()}
        views = {name: f"SELECT * FROM {relations[name]}" for name in changed_tables}
        views |= {
            name: template.format(**relations)
            for name, template in self.notes.get("views", {}).items()
        }
        for name, query in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
