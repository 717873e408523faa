"""Large change batches shuffle only the affected rows, not the full tables."""

import uuid
from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from adtally.plans import history
from adtally.queries import warehouse as queries
from adtally.scaling.joins import BROADCAST_SETTING
from adtally.scaling.windows import SlicedWindow, over_preceding
from adtally.sources.incremental import DELETED, IncrementalStore, semi_join_filter
from adtally.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    campaign,
    run_sql,
    settings,
    update,
    write_data_folder,
)

NO_BROADCAST_CONFIG = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_shuffle_write_records(jvm_context, stage_id):
    """Return the number of shuffle records a stage wrote, or 0 if it was evicted from the status store.

    Long-running sessions evict skipped stages first, and those wrote no records.
    """
    try:
        return (
            jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        )
    except Py4JJavaError as error:
        if "No stage with id" not in str(error):
            raise
        return 0


@contextmanager
def shuffling_at_most(spark, records):
    """Assert that the jobs in the block write between 1 and `records` shuffle records in total."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        yield
    finally:
        sc.removeJobTag(tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert (
        0
        < sum(
            get_shuffle_write_records(jvm_context, stage_id) for stage_id in stage_ids
        )
        <= records
    )


@pytest.mark.parametrize("store_type", [IncrementalStore, Warehouse])
def test_read_after_merge_does_not_shuffle_unchanged_rows(
    spark, tmp_path, store_type, either_join
):
    store = store_type(spark, str(tmp_path))
    store.replace(
        "items", spark.range(20_000).selectExpr("nullif(id, 0) AS id", "'old' AS state")
    )
    upserts = [(key, "new", False) for key in (None, *range(19_900, 20_100))]
    for changes in (upserts, [(7, "old", True), (19_900, "newer", False)]):
        changes_df = spark.createDataFrame(
            changes, f"id bigint, state string, {DELETED} boolean"
        )
        store.publish({"items": store.merge("items", changes_df, ["id"])})

    with shuffling_at_most(spark, 2_000):
        actual = store.table("items").collect()
    expected = {key: "old" for key in range(1, 20_000) if key != 7} | {
        key: "new" for key, _, _ in upserts
    }
    assert_same_rows(actual, (expected | {19_900: "newer"}).items())


def test_large_key_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path):
    store = IncrementalStore(spark, str(tmp_path))
    keys_df = spark.range(0, 100_000, 50)
    files = store.append("items", spark.range(100_000), order=["id"])
    with settings(spark, NO_BROADCAST_CONFIG), shuffling_at_most(spark, 15_000):
        actual = store.read(files, semi_join_filter(keys_df, ["id"])).collect()
    assert_same_rows(actual, keys_df)


def test_annotating_twice_shuffles_unskewed_groups_once(spark):
    df = spark.range(20_000).selectExpr(
        "if(id < 2000, 0, id DIV 2) AS key", "id", "id * id AS carried"
    )
    df, window = SlicedWindow.by_sample(["key"], ["id"], df, slices=50).shuffled(df)
    with_previous_df = window.annotate(df, previous=over_preceding(F.max, "id")).filter(
        "previous IS NOT NULL"
    )
    numbered_df = window.annotate(
        with_previous_df, earlier=over_preceding(F.sum, F.lit(1))
    )
    with shuffling_at_most(spark, 25_000):
        actual = numbered_df.select("id", "carried", "earlier").collect()
    skewed = [(n, n * n, n - 1) for n in range(1, 2000)]
    unskewed = [(n, n * n, 0) for n in range(2001, 20_000, 2)]
    assert_same_rows(actual, skewed + unskewed)


def test_version_history_shuffles_unchanged_campaigns_only_for_sorted_write(
    spark, tmp_path
):
    uniform = [update(n, n % 5, n * 41, roi=2 + n % 3) for n in range(500)]
    skewed = [update(1000 + n, n // 2, 7, roi=n // 5 % 3) for n in range(100)]
    tables = {
        "campaigns": map(campaign, range(20_000)),
        "campaign_updates": uniform + skewed + skewed[:10],
    }
    data_dir = write_data_folder(tmp_path, tables)
    with settings(spark, NO_BROADCAST_CONFIG), shuffling_at_most(spark, 35_000):
        actual = queries.campaign_version_history(spark, data_dir).collect()
    assert_same_rows(actual, run_sql(queries.CAMPAIGN_VERSION_HISTORY_SQL, data_dir))
