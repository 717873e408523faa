"""Append to and merge into stored tables without rewriting them (merge-on-read).

Plain Parquet has no ``MERGE``. Each batch of changes is written as a delta layer next to the table's base folder, and
readers take the latest row per key. Once there are many layers, those of similar size are compacted together, and into
the base when they approach its size, so a row is rewritten only a few times however many batches follow. If a table's
sort ``order`` matches the columns that batches look it up by, only the matching pages are read.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.scaling.joins import Lookup, join_lookup, join_null_safe
from adtally.scaling.ranges import build_range_filter
from adtally.scaling.sieve import Sieve
from adtally.sources.filesystem import Folder
from adtally.sources.store import TableFiles, TableStore, schema_to_ddl

MAX_LAYERS = 16

# Change row metadata: the tombstone flag that deletes a key, and the release that wrote the row.
DELETED = "_deleted"
RELEASE = "_release"
# Optional flag guaranteeing that a change row inserts a new key, so readers can skip looking it up.
ADDED = "_added"

RowFilter = Callable[[DataFrame], DataFrame]


def _no_filter(rows: DataFrame) -> DataFrame:
    return rows


def semi_join_filter(
    keys_df: DataFrame, key: Sequence[str], spread_by: Sequence[str] = ()
) -> RowFilter:
    """Build a filter for rows whose ``key`` is in ``keys_df``, a stored or checkpointed table with one row per key.

    Ranges on the first key column are pushed down to the Parquet scan. Use ``spread_by`` if the input may be skewed.
    """

    @cache
    def prepare_lookup() -> tuple[Lookup, Column]:
        in_range = (
            build_range_filter(key[0], keys_df.select(key[0], key[0]))
            | F.col(key[0]).isNull()
        )
        return Lookup.of_stored(keys_df.select(*key)), in_range

    def filter_rows(rows: DataFrame) -> DataFrame:
        lookup, in_range = prepare_lookup()
        rows = rows.filter(in_range)
        if not lookup.fits_broadcast:
            rows, _ = Sieve.of_stored(lookup.table).split(rows)
        return join_lookup(rows, lookup, key, "left_semi", spread_by)

    return filter_rows


def layer_schema(files: TableFiles) -> str:
    return f"{files.schema}, {DELETED} boolean, {RELEASE} bigint"


class IncrementalStore(TableStore):
    """A table store that also supports appends and keyed merges. Changes may add new columns."""

    def append(
        self, name: str, rows: DataFrame, order: Sequence[str] = ()
    ) -> TableFiles:
        """Append ``rows`` and return the new table version. The table is created if it does not exist."""
        return self.merge(
            name, rows, self.tables[name].key if name in self.tables else (), order
        )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        key: Sequence[str],
        order: Sequence[str] = (),
    ) -> TableFiles:
        """Apply upserts and deletes by ``key`` and return the new table version."""
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, F.lit(False))
        if name not in self.tables:
            return self.write(
                name,
                changes_df.filter(~F.col(DELETED)).drop(DELETED, ADDED),
                order=order,
            )

        current = self.tables[name]
        base_df = self.read_folder(current)
        changes_df = changes_df.withColumns(
            {
                c: F.col(c).cast(dtype)
                for c, dtype in base_df.dtypes
                if c in changes_df.columns
            }
        )
        versioned_df = changes_df.withColumn(
            RELEASE, F.lit(self.release + 1).cast("bigint")
        )
        # Sort inserted rows into separate pages, so scans for the other keys can skip them.
        layer = self.write(
            name,
            versioned_df,
            order=[ADDED, *order] if order and ADDED in changes_df.columns else order,
        )
        schema = schema_to_ddl(
            base_df.unionByName(
                changes_df.drop(DELETED, ADDED), allowMissingColumns=True
            ).schema
        )
        files = replace(
            current,
            schema=schema,
            layers=(*current.layers, layer.folder),
            key=tuple(key),
        )
        return (
            self._folded(name, files, order)
            if len(files.layers) > MAX_LAYERS
            else files
        )

    def read(self, files: TableFiles, row_filter: RowFilter = _no_filter) -> DataFrame:
        """Read a table version, optionally filtered by ``row_filter``.

        The filter is applied before changes are resolved, so excluded rows are never shuffled. It must
        only reference columns that are immutable for a given row.
        """
        base_df = row_filter(self.read_folder(files))
        if not files.layers:
            return base_df
        changes_df = self._changes(files, row_filter)
        if files.key and row_filter is _no_filter:
            base_df = self._unchanged(base_df, files)
        elif files.key:
            base_df = join_null_safe(
                base_df, changes_df.select(*files.key), files.key, "left_anti"
            )
        return base_df.unionByName(
            changes_df.filter(~F.col(DELETED)).drop(DELETED, RELEASE)
        )

    def read_changed(
        self, files: TableFiles, row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        """Like ``read``, but return only the rows upserted by the version's layers, without scanning the base.

        A version without layers is read in full, because the latest changes may have been compacted into its base.
        """
        if not files.layers:
            return self.read(files, row_filter)
        return (
            self._changes(files, row_filter)
            .filter(~F.col(DELETED))
            .drop(DELETED, RELEASE)
        )

    def rows_so_far(
        self, name: str, template_df: DataFrame, row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        """Return the published rows that pass ``row_filter``, or an empty ``template_df`` before the first release."""
        return (
            self.read(self.tables[name], row_filter)
            if name in self.tables
            else template_df.filter(F.lit(False))
        )

    def _layers(self, files: TableFiles) -> DataFrame:
        return self.spark.read.schema(layer_schema(files)).parquet(
            *map(self.path, files.layers)
        )

    def _changed_keys(self, files: TableFiles) -> Lookup:
        return Lookup.of_stored(self._layers(files).select(*files.key))

    def _replaced_keys(self, files: TableFiles) -> DataFrame:
        """Return changed keys that may be in the base. Includes all rows lacking ``ADDED``, as in compacted layers."""
        layers_df = self.spark.read.schema(f"{files.schema}, {ADDED} boolean").parquet(
            *map(self.path, files.layers)
        )
        return layers_df.filter(F.col(ADDED).isNull() | ~F.col(ADDED)).select(
            *files.key
        )

    def _unchanged(self, base_df: DataFrame, files: TableFiles) -> DataFrame:
        """Return the base rows that no layer updates or deletes. Only rows that may have changed are shuffled."""
        # Size by all changed keys so that large batches use the Bloom filter, which needs less memory than a broadcast.
        changed_keys = Lookup(
            self._replaced_keys(files), self._changed_keys(files).size
        )
        if changed_keys.fits_broadcast:
            return join_lookup(base_df, changed_keys, files.key, "left_anti")
        candidates_df, unchanged_df = Sieve.of_stored(changed_keys.table).split(base_df)
        return unchanged_df.union(
            join_lookup(candidates_df, changed_keys, files.key, "left_anti")
        )

    def _changes(
        self, files: TableFiles, row_filter: RowFilter = _no_filter
    ) -> DataFrame:
        changes_df = row_filter(self._layers(files))
        if not files.key or len(files.layers) == 1:
            return changes_df
        latest_df = changes_df.groupBy(*files.key).agg(
            F.max_by(F.struct(*changes_df.columns), RELEASE).alias("newest")
        )
        return latest_df.select("newest.*")

    def _folded(self, name: str, files: TableFiles, order: Sequence[str]) -> TableFiles:
        """Compact layers, starting from the oldest one that is no larger than all newer layers combined."""
        base_size, *layer_sizes = (
            Folder(self.spark, self.path(folder)).size()
            for folder in (files.folder, *files.layers)
        )
        if sum(layer_sizes) >= base_size / 2:
            return self.write(
                name, self.read(files), order=order, partition_by=files.partition_by
            )
        start = next(
            (
                i
                for i, size in enumerate(layer_sizes)
                if size <= sum(layer_sizes[i + 1 :])
            ),
            len(layer_sizes) - 2,
        )
        compacted = self.write(
            name,
            self._changes(replace(files, layers=files.layers[start:])),
            order=order,
        )
        return replace(files, layers=(*files.layers[:start], compacted.folder))
