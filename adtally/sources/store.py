"""Versioned table storage with atomic publishing.

``mode("overwrite")`` deletes the old files first, so an interrupted write leaves nothing readable and multiple tables
cannot be updated atomically. Instead, every write goes to a new folder, ``<location>/<table>/<version>``, and a small
numbered manifest in ``<location>/_releases`` then records the current folder of every table. Nothing is ever deleted.
Each location supports one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.scaling.concurrency import run_concurrently
from adtally.sources.filesystem import Folder

# The CSV options make values round-trip: embedded quotes are doubled and surrounding whitespace is preserved.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Keep Parquet pages small in sorted tables, because key lookups read whole pages.
SORTED_PAGE_ROWS = 2000

_VERSION_PATTERN = re.compile(r"r([0-9]+)_[0-9a-f]{12}")


@dataclass(frozen=True)
class TableFiles:
    """One version of a table. Folders are relative to the store; ``layers`` and ``key`` apply to incremental tables."""

    folder: str
    schema: str
    file_format: str = "parquet"
    layers: Sequence[str] = ()
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()


Tables = dict[str, TableFiles]


def _to_json(tables: Tables, **extra: Any) -> str:
    return json.dumps(
        {"tables": {name: asdict(files) for name, files in tables.items()}, **extra},
        indent=1,
    )


def _parse_tables(manifest: Mapping[str, Any]) -> Tables:
    return {name: TableFiles(**files) for name, files in manifest["tables"].items()}


def schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name.replace('`', '``')}` {field.dataType.simpleString()}"
        for field in schema
    )


def _release_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _find_latest_release(releases: Folder) -> int:
    """Find the latest release number by exponential search. Releases are numbered from 1 without gaps."""
    upper_bound = 1
    while releases.has(_release_file_name(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not releases.has(_release_file_name(n)),
        )
        - 1
    )


class TableStore:
    """The tables at one location, as of the latest release. ``notes`` holds the job metadata published with them."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = Folder(spark, location).path
        self._releases = Folder(spark, f"{self.location}/_releases")
        self.release = _find_latest_release(self._releases)
        self.tables: Tables = {}
        self.notes: dict[str, Any] = {}
        if self.release:
            manifest = json.loads(
                self._releases.read_text(_release_file_name(self.release))
            )
            self.tables = _parse_tables(manifest)
            self.notes = manifest["notes"]

    def path(self, folder: str) -> str:
        """Return the absolute path of a table's folder, for tools that read the files directly."""
        return f"{self.location}/{folder}"

    def new_version(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> TableFiles:
        """Return the metadata for the next version of a table, with a unique folder name."""
        return TableFiles(
            f"{name}/r{self.release + 1}_{uuid.uuid4().hex[:12]}",
            schema_to_ddl(schema),
            file_format,
        )

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        order: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> TableFiles:
        """Write a new table version, optionally sorted or partitioned. It is visible to readers once published."""
        files = replace(
            self.new_version(name, df.schema, file_format),
            partition_by=tuple(partition_by),
        )
        options = dict(FORMAT_OPTIONS[file_format])
        if order:
            df = df.repartitionByRange(*partition_by, *order).sortWithinPartitions(
                *partition_by, *order
            )
            options["parquet.page.row.count.limit"] = SORTED_PAGE_ROWS
        elif partition_by:
            df = df.hint("rebalance", *partition_by)
        df.write.save(
            self.path(files.folder),
            file_format,
            partitionBy=list(partition_by) or None,
            **options,
        )
        return files

    def write_all(
        self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> Tables:
        """Write several tables concurrently. A table passed as a callable is also planned in its own thread."""

        def write_table(name: str) -> TableFiles:
            source = tables[name]
            return self.write(
                name, source if isinstance(source, DataFrame) else source()
            )

        return run_concurrently(
            self.spark, {name: partial(write_table, name) for name in tables}
        )

    def write_split(
        self, df: DataFrame, destination: Column, columns: Mapping[str, Sequence[str]]
    ) -> Tables:
        """Route each row to its ``destination`` table in a single pass. ``columns`` maps each table to its columns."""
        parent_folder = self.new_version(next(iter(columns)), df.schema).folder
        select_exprs = []
        for column in df.columns:
            if target_tables := ", ".join(
                f"'{name}'" for name in columns if column in columns[name]
            ):
                select_exprs.append(
                    f"if(part IN ({target_tables}), `{column}`, NULL) AS `{column}`"
                )
        routed_df = df.withColumn("part", destination).selectExpr("part", *select_exprs)
        routed_df.write.partitionBy("part").parquet(self.path(parent_folder))

        tables = {}
        for name, table_columns in columns.items():
            tables[name] = TableFiles(
                f"{parent_folder}/part={name}",
                schema_to_ddl(df.select(*table_columns).schema),
            )
            Folder(self.spark, self.path(tables[name].folder)).create()
        return tables

    def read(self, files: TableFiles) -> DataFrame:
        """Read a table version, whether or not it is published."""
        if files.layers:
            raise ValueError(
                f"{self.path(files.folder)} has layers of changes; read it with an IncrementalStore"
            )
        return self.read_folder(files)

    def read_folder(self, files: TableFiles) -> DataFrame:
        """Read a version's base folder without applying its change layers."""
        reader = self.spark.read.schema(files.schema).format(files.file_format)
        return reader.options(**FORMAT_OPTIONS[files.file_format]).load(
            self.path(files.folder)
        )

    def published(self, name: str) -> TableFiles:
        """Return the metadata of a table's published version."""
        if name not in self.tables:
            raise LookupError(f"{self.location} has no published table {name!r}")
        return self.tables[name]

    def table(self, name: str) -> DataFrame:
        """Read the published version of a table."""
        return self.read(self.published(name))

    def publish(self, tables: Tables, **notes: Any) -> None:
        """Publish the given versions atomically, leaving other tables and notes unchanged."""
        tables = {**self.tables, **tables}
        notes = {**self.notes, **notes}
        self._releases.create_text(
            _release_file_name(self.release + 1), _to_json(tables, notes=notes)
        )
        self.tables, self.notes, self.release = tables, notes, self.release + 1

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write and publish one table, then return a DataFrame that reads the published version."""
        self.publish({name: self.write(name, df, file_format)})
        return self.table(name)

    def resume(
        self, step: str, input_fingerprint: str, run_step: Callable[[], Tables]
    ) -> Tables:
        """Run a step of the next release, or reuse its output if an interrupted run completed it for the same input."""
        steps_folder = Folder(self.spark, self.path("_steps"))
        manifest_name = f"r{self.release + 1}-{step}-{input_fingerprint}.json"
        if steps_folder.has(manifest_name):
            return _parse_tables(json.loads(steps_folder.read_text(manifest_name)))
        tables = run_step()
        steps_folder.create_text(manifest_name, _to_json(tables))
        return tables

    def superseded_folders(self) -> list[str]:
        """List version folders that neither the latest release nor a running job uses, for a retention job to expire."""
        folders = [
            folder
            for files in self.tables.values()
            for folder in (files.folder, *files.layers)
        ]
        active_versions = {folder.split("/")[1] for folder in folders}
        return [
            self.path(f"{name}/{version}")
            for name in self.tables
            for version in Folder(self.spark, self.path(name)).names()
            if (match := _VERSION_PATTERN.fullmatch(version))
            and int(match[1]) <= self.release
            and version not in active_versions
        ]
