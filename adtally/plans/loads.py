"""Ingestion jobs that load source files into raw tables, and raw tables into the typed campaign table.

The ``write_`` functions write new table versions without publishing them, so a larger job can publish them together
with its other outputs.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import cleaning, profiling
from adtally.operators.constraints import TableKeys, verify_keys
from adtally.operators.features import with_ctr
from adtally.scaling.concurrency import run_concurrently
from adtally.schemas import CAMPAIGN_COLUMNS, CAMPAIGN_SCHEMA
from adtally.sources import csv_files, inference, zip_archives
from adtally.sources.incremental import IncrementalStore, semi_join_filter
from adtally.sources.landing import other_files
from adtally.sources.scratch import checkpoint_rows
from adtally.sources.store import Tables, TableStore
from adtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING = "staging"
CAMPAIGN_TABLE = "campaigns"
CLEANED_EXPORT = "cleaned_campaigns"
MALFORMED_LINES = "malformed_lines"
DAMAGED_ARCHIVES = "damaged_archives"
REJECTED_ROWS = "rejected_rows"
SKIPPED_FILES = "skipped_files"

CAMPAIGN_KEYS = {CAMPAIGN_TABLE: TableKeys("campaign_id")}


def skipped_files(
    spark: SparkSession, folder: str, extensions: Sequence[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Return a ``write_all`` entry that lists the files in ``folder`` skipped by a reader of these extensions."""
    return {SKIPPED_FILES: partial(other_files, spark, folder, extensions)}


def _write_parsed_lines(
    parsed: DataFrame,
    columns: Mapping[str, Sequence[str]],
    folder: str,
    extensions: Sequence[str],
    store: TableStore,
) -> Tables:
    """Route parsed lines to their target tables, and list the folder's other file types in ``skipped_files``."""
    is_record = F.col("is_record")
    target_table = (
        F.when(is_record, STAGING)
        .when(~is_record, MALFORMED_LINES)
        .otherwise(DAMAGED_ARCHIVES)
    )
    writes = {
        "lines": partial(store.write_split, parsed, target_table, columns),
        "files": partial(
            store.write_all, skipped_files(store.spark, folder, extensions)
        ),
    }
    results = run_concurrently(store.spark, writes)
    return results["lines"] | results["files"]


def write_staging(source_folder: str, store: TableStore) -> Tables:
    """Parse CSV files by column position, writing records to ``staging`` and other lines to ``malformed_lines``."""
    parsed = csv_files.parse_by_position(
        csv_files.read_lines(store.spark, source_folder)
    )
    columns = {
        STAGING: ["file_id", *CAMPAIGN_COLUMNS],
        MALFORMED_LINES: ["file_id", "line"],
    }
    return _write_parsed_lines(
        parsed, columns, source_folder, csv_files.EXTENSIONS, store
    )


def load_staging(source_folder: str, store: TableStore) -> DataFrame:
    """Overwrite the staging and quarantine tables from a folder of CSV files, and return the staging table."""
    store.publish(write_staging(source_folder, store))
    return store.table(STAGING)


def load_archives(source_folder: str, store: TableStore) -> DataFrame:
    """Overwrite the staging and quarantine tables from a folder of zip archives, and return the staging table.

    Columns are matched by header name. Corrupt archives are listed in ``damaged_archives``.
    """
    blocks = zip_archives.read_blocks(store.spark, source_folder).unionByName(
        zip_archives.empty_file_blocks(store.spark, source_folder),
        allowMissingColumns=True,
    )
    parsed = zip_archives.parse_by_header(blocks).withColumn("damage", F.col("line"))
    columns = {
        STAGING: ["file_id", "member_name", *CAMPAIGN_COLUMNS],
        MALFORMED_LINES: ["file_id", "member_name", "line"],
        DAMAGED_ARCHIVES: ["file_id", "damage"],
    }
    store.publish(
        _write_parsed_lines(
            parsed, columns, source_folder, zip_archives.EXTENSIONS, store
        )
    )
    return store.table(STAGING)


def load_inferred(
    source_folder: str, store: TableStore, columns: Sequence[str] | None = None
) -> DataFrame:
    """Overwrite the staging and quarantine tables from CSV files with differing schemas, and return the staging table.

    The files are combined into one table with inferred column types.
    """
    lines = csv_files.read_lines(store.spark, source_folder, skip_blank=True)
    records, malformed_lines = inference.read_inferred(lines, columns)
    skipped = skipped_files(store.spark, source_folder, csv_files.EXTENSIONS)
    store.publish(
        store.write_all({STAGING: records, MALFORMED_LINES: malformed_lines, **skipped})
    )
    return store.table(STAGING)


def export_cleaned(source_folder: str, store: TableStore) -> DataFrame:
    """Overwrite the CSV export with the archives' complete, deduplicated records and their click-through rate."""
    cleaned = with_ctr(
        cleaning.clean_complete(zip_archives.read_records(store.spark, source_folder))
    )
    skipped = store.write_all(
        skipped_files(store.spark, source_folder, zip_archives.EXTENSIONS)
    )
    store.publish(
        {CLEANED_EXPORT: store.write(CLEANED_EXPORT, cleaned, "csv"), **skipped}
    )
    return store.table(CLEANED_EXPORT)


def write_campaigns(staged: DataFrame, warehouse: Warehouse) -> Tables:
    """Create a new campaign table with the declared schema and insert the cleaned staging rows."""
    files = warehouse.recreate(CAMPAIGN_TABLE, CAMPAIGN_SCHEMA)
    warehouse.insert(files, cleaning.clean_required(staged))
    return {CAMPAIGN_TABLE: files}


def load_campaigns(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the campaign table with a cleaned batch, after validating its primary key.

    Row and missing-value counts are logged and saved with the release as the ``load_checks`` note.
    """
    tables = write_campaigns(staged, warehouse)
    loaded = warehouse.read(tables[CAMPAIGN_TABLE])
    results = run_concurrently(
        warehouse.spark,
        {
            "keys": partial(verify_keys, {CAMPAIGN_TABLE: loaded}, CAMPAIGN_KEYS),
            "checks": profiling.missing_values(loaded).first,
        },
    )
    checks = results["checks"].asDict()
    log.info("loaded the campaign table: %s", checks)
    warehouse.publish(tables, load_checks=checks)
    return warehouse.table(CAMPAIGN_TABLE)


class CampaignChanges(NamedTuple):
    """A validated but unpublished version of the campaign table, and the ``rows`` it inserts or updates."""

    tables: Tables
    rows: DataFrame


def write_changes(changes: DataFrame, store: IncrementalStore) -> CampaignChanges:
    """Upsert campaigns as a new layer of the campaign table, without rewriting its existing files.

    Each row replaces any stored row with the same ID, so the primary key only needs validating on the incoming rows.
    """
    changes = checkpoint_rows(changes)
    verify_keys({CAMPAIGN_TABLE: changes}, CAMPAIGN_KEYS)
    files = store.merge(CAMPAIGN_TABLE, changes, ["campaign_id"], order=["campaign_id"])
    return CampaignChanges({CAMPAIGN_TABLE: files}, changes)


def write_appended(staged: DataFrame, store: IncrementalStore) -> CampaignChanges:
    """Append the cleaned rows whose ID is not yet in the campaign table, so reruns are idempotent."""
    incoming = checkpoint_rows(cleaning.clean_required(staged))
    existing = store.read(
        store.published(CAMPAIGN_TABLE), semi_join_filter(incoming, ["campaign_id"])
    )
    return write_changes(
        incoming.join(existing.select("campaign_id"), "campaign_id", "left_anti"), store
    )


def write_appended_files(
    source_folder: str, store: IncrementalStore
) -> CampaignChanges:
    """Append new campaigns from CSV files, also writing ``staging``, ``malformed_lines`` and ``skipped_files``."""
    staging_tables = write_staging(source_folder, store)
    changes = write_appended(store.read(staging_tables[STAGING]), store)
    return CampaignChanges(staging_tables | changes.tables, changes.rows)


def append_campaigns(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert a batch's new campaigns and publish them atomically, after validating the primary key."""
    warehouse.publish(write_appended(staged, warehouse).tables)
    return warehouse.table(CAMPAIGN_TABLE)


def quarantine_rejected(staged: DataFrame, store: TableStore) -> DataFrame:
    """Overwrite ``rejected_rows`` with the staging rows that the typed load rejects, each with its reason."""
    return store.replace(REJECTED_ROWS, cleaning.rejected_rows(staged))
