"""Streaming jobs match the batch results regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from adtally.operators import cleaning
from adtally.plans.loads import CAMPAIGN_TABLE, MALFORMED_LINES, REJECTED_ROWS
from adtally.queries import streams
from adtally.sources import csv_files
from adtally.sources.incremental import IncrementalStore
from adtally.sources.tables import stream_table
from adtally.streaming import ingest, kpis, last_click, monitoring
from tests import plain_python
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_same_rows,
    make_conversion,
    run_sql,
    make_touch,
    tuples,
    update,
)

JOBS = {
    "monthly kpis": (
        kpis.track_monthly_kpis,
        ["campaigns"],
        lambda store: store.table(kpis.MONTHLY_KPIS),
        streams.STREAM_MONTHLY_TREND_SQL,
    ),
    "channel kpis": (
        kpis.track_channel_kpis,
        ["campaign_updates"],
        kpis.channel_kpis,
        streams.STREAM_CHANNEL_KPIS_SQL,
    ),
    "feed monitor": (
        monitoring.monitor_feed,
        ["campaign_updates"],
        lambda store: store.table(monitoring.DAILY_COUNTS),
        streams.STREAM_DAILY_FEED_MONITOR_SQL,
    ),
    "alerts": (
        monitoring.alert_on_roi_drops,
        ["campaign_updates"],
        lambda store: store.table(monitoring.ALERTS),
        streams.STREAM_ROI_DROP_ALERTS_SQL,
    ),
    "last click": (
        last_click.match_last_clicks,
        ["touchpoints", "conversions"],
        last_click.matches,
        streams.STREAM_LAST_CLICK_SQL,
    ),
}


class FailBeforePublishStore(IncrementalStore):
    def publish(self, tables, **notes):
        raise Stopped


class FailAfterPublishStore(IncrementalStore):
    def publish(self, tables, **notes):
        super().publish(tables, **notes)
        raise Stopped


class StreamingJobHarness:
    """Test harness that appends files to the input tables and restarts the streaming job on each run."""

    def __init__(self, spark, folder, job_factory, tables):
        self.spark = spark
        self.folder = folder
        self.define = job_factory
        self.tables = tables
        for name in tables:
            (folder / f"{name}.parquet").mkdir()

    def deliver(self, name, rows):
        table_folder = self.folder / f"{name}.parquet"
        pq.write_table(
            make_arrow_table(name, rows),
            table_folder / f"{len(os.listdir(table_folder))}.parquet",
        )

    def run(self, store_type=IncrementalStore):
        job = self.define(
            *[
                stream_table(self.spark, str(self.folder), name, batch_bytes=1)
                for name in self.tables
            ]
        )
        return job.catch_up(store_type(self.spark, str(self.folder / "store")))


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_stream_with_restarts_matches_batch_result(
    spark, awkward_data, tmp_path, name, either_join
):
    job_factory, tables, read_result, reference_sql = JOBS[name]
    harness = StreamingJobHarness(spark, tmp_path, job_factory, tables)
    rows_by_table = {
        table: plain_python.read_table_rows(awkward_data, table) for table in tables
    }
    for table in tables:
        random.Random(either_join).shuffle(rows_by_table[table])

    for batch_index, store_type in enumerate(
        [FailAfterPublishStore, FailBeforePublishStore, FailAfterPublishStore]
    ):
        for table in tables:
            harness.deliver(table, rows_by_table[table][batch_index::3])
        with pytest.raises(StreamingQueryException, match="Stopped"):
            harness.run(store_type)
    store = harness.run()
    assert store.notes["batch_id"] == 2
    assert_same_rows(read_result(store), run_sql(reference_sql, awkward_data))


def test_csv_files_are_ingested_exactly_once_across_restarts(
    spark, awkward_data, tmp_path
):
    source_dir = tmp_path / "source"
    store_path = str(tmp_path / "store")
    source_dir.mkdir()
    files = plain_python.read_table_rows(awkward_data, "csv_files")
    job = ingest.ingest_csv(csv_files.stream_lines(spark, str(source_dir)))

    def write_csv_batch(batch_index):
        for file in files[batch_index::3]:
            (source_dir / f"{file['file_id']}.csv").write_bytes(file["body"].encode())

    for batch_index, store_type in enumerate(
        [FailAfterPublishStore, FailBeforePublishStore]
    ):
        write_csv_batch(batch_index)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.catch_up(store_type(spark, store_path))
    write_csv_batch(2)
    store = job.catch_up(IncrementalStore(spark, store_path))

    parsed_df = csv_files.parse_by_position(
        csv_files.read_lines(spark, str(source_dir))
    )
    assert_same_rows(
        store.table(CAMPAIGN_TABLE),
        run_sql(streams.STREAM_CSV_INGEST_SQL, awkward_data),
    )
    assert_same_rows(store.table(MALFORMED_LINES), csv_files.malformed_lines(parsed_df))
    assert_same_rows(
        store.table(REJECTED_ROWS),
        cleaning.find_invalid_rows(csv_files.valid_records(parsed_df)),
    )


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["feed monitor"][:2])
    harness.deliver("campaign_updates", [update(1, 0, 7)])
    harness.run()
    harness.deliver("campaign_updates", [update(2, 0, 7)])
    os.utime(tmp_path / "campaign_updates.parquet" / "1.parquet", (1e9, 1e9))
    assert tuples(
        harness.run().table(monitoring.DAILY_COUNTS).select("n_updates", "n_campaigns")
    ) == [(2, 1)]


def test_channel_kpis_drop_empty_channel_and_ignore_stale_update(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["channel kpis"][:2])
    for campaign_update in (
        update(1, 0, 7),
        update(3, 2, 7, channel_used=None, clicks=None),
        update(4, 1, 7, channel_used="Old"),
    ):
        harness.deliver("campaign_updates", [campaign_update])
        store = harness.run()
    assert tuples(kpis.channel_kpis(store)) == [
        (None, 1, None, 1000, Decimal(1000), Decimal(2))
    ]


def test_late_updates_modify_and_retract_alert(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["alerts"][:2])
    for updates, expected in [
        ([update(1, 0, 7, roi=5), update(2, 9, 7, roi=4)], [(2, 1)]),
        ([update(3, 3, 7, roi=6)], [(2, 3)]),
        ([update(4, 6, 7, roi="4.9999"), update(2, 9, 7, roi=4)], [(4, 3)]),
    ]:
        harness.deliver("campaign_updates", updates)
        assert (
            tuples(
                harness.run()
                .table(monitoring.ALERTS)
                .select("update_id", "previous_update_id")
            )
            == expected
        )


def test_late_click_replaces_match_only_if_newer_and_within_lookback_window(
    spark, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, *JOBS["last click"][:2])
    harness.deliver("conversions", [make_conversion(1, 720, 5)])
    for touches, expected in [
        (
            [
                make_touch(1, -0.001, 5, "Web"),
                make_touch(2, 720.001, 5, "Web"),
                make_touch(3, 700, 5, "Web", kind="impression"),
            ],
            None,
        ),
        ([make_touch(6, 0, 5, None)], 6),
        ([make_touch(5, 0, 5, "Web")], 6),
        ([make_touch(4, 720, 5, "Web")], 4),
    ]:
        harness.deliver("touchpoints", touches)
        assert tuples(
            last_click.matches(harness.run()).select("conversion_id", "touch_id")
        ) == [(1, expected)]
