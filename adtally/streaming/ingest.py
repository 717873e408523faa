"""Streaming ingestion of CSV files into the typed campaign table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import cleaning
from adtally.plans.loads import (
    CAMPAIGN_TABLE,
    MALFORMED_LINES,
    REJECTED_ROWS,
    skipped_files,
)
from adtally.scaling.concurrency import run_concurrently
from adtally.schemas import CAMPAIGN_COLUMNS
from adtally.sources import csv_files
from adtally.sources.incremental import IncrementalStore, semi_join_filter
from adtally.sources.scratch import checkpoint_rows
from adtally.sources.store import TableFiles, Tables
from adtally.streaming.runner import StreamJob


def ingest_csv(lines: DataFrame) -> StreamJob:
    """Upsert a stream of CSV lines into ``campaigns``, quarantining bad input in ``malformed_lines`` and ``rejected_rows``.

    As in the batch load, deduplication keeps the row with the lowest sort key per id, so file order does not matter.
    """
    return StreamJob(lines, _ingest_batch)


def ingest_folder(spark: SparkSession, folder: str) -> StreamJob:
    """Ingest a landing folder like ``ingest_csv``. Each batch also refreshes ``skipped_files``, the list of non-CSV files."""

    def process_batch(lines: DataFrame, store: IncrementalStore) -> Tables:
        return _ingest_batch(lines, store) | store.write_all(
            skipped_files(spark, folder, csv_files.EXTENSIONS)
        )

    return StreamJob(csv_files.stream_lines(spark, folder), process_batch)


def _ingest_batch(lines: DataFrame, store: IncrementalStore) -> Tables:
    parsed_df = csv_files.parse_by_position(lines).persist()
    records = csv_files.valid_records(parsed_df)
    writes = {
        CAMPAIGN_TABLE: partial(_merge_campaigns, records, store),
        MALFORMED_LINES: partial(
            store.append, MALFORMED_LINES, csv_files.malformed_lines(parsed_df)
        ),
        REJECTED_ROWS: partial(
            store.append, REJECTED_ROWS, cleaning.find_invalid_rows(records)
        ),
    }
    try:
        return run_concurrently(store.spark, writes)
    finally:
        parsed_df.unpersist()


def _merge_campaigns(records: DataFrame, store: IncrementalStore) -> TableFiles:
    incoming_df = checkpoint_rows(cleaning.clean_required(records))
    sort_key = cleaning.row_sort_key(CAMPAIGN_COLUMNS[1:])
    existing_df = store.rows_so_far(
        CAMPAIGN_TABLE, incoming_df, semi_join_filter(incoming_df, ["campaign_id"])
    )
    joined_df = incoming_df.join(
        existing_df.select("campaign_id", sort_key.alias("held")), "campaign_id", "left"
    )
    upserts_df = joined_df.filter(
        F.col("held").isNull() | (sort_key < F.col("held"))
    ).drop("held")
    return store.merge(
        CAMPAIGN_TABLE, upserts_df, ["campaign_id"], order=["campaign_id"]
    )
