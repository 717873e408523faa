"""Tests that jobs scan a large table only in the steps that need its rows."""

import uuid
from contextlib import contextmanager

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from adtally.operators import star
from adtally.operators.constraints import ConstraintError
from adtally.plans import history, maintenance, star_schema
from adtally.queries import warehouse as queries
from adtally.sources import incremental
from adtally.sources.incremental import ADDED, DELETED, IncrementalStore
from adtally.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    campaign,
    make_dataframe,
    tuples,
    update,
    write_data_folder,
)
from tests.test_incremental_jobs import create_test_warehouse


def get_input_records(jvm_context, stage_id):
    """Return a stage's input record count, or 0 if the stage was evicted from the status store.

    Long-running sessions evict skipped stages first, and those read no records.
    """
    try:
        return jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
    except Py4JJavaError as error:
        if "No stage with id" not in str(error):
            raise
        return 0


@contextmanager
def reading_at_most(spark, records):
    """Assert that the Spark jobs in the block read between 1 and `records` rows from files in total."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        yield
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert (
        0
        < sum(get_input_records(jvm_context, stage_id) for stage_id in stage_ids)
        <= records
    )


def test_star_schema_build_and_incremental_load_take_at_most_six_scans(spark, tmp_path):
    campaigns = [campaign(n, location=None if n < 2 else "North") for n in range(5_000)]
    updates = [
        update(1, 0, 0),
        update(2, 0, 2, company=None),
        update(3, 0, 3, campaign_date=None),
        update(4, 0, None),
    ]
    updates += [update(5, 0, 5_000, company="")] * 2
    data_dir = write_data_folder(
        tmp_path, {"campaigns": campaigns, "campaign_updates": updates}
    )
    with reading_at_most(spark, 31_000):
        actual = (
            queries.star_incremental_load(spark, data_dir)
            .select("campaign_id", "last_update_id")
            .collect()
        )
    assert_same_rows(
        actual, (dict.fromkeys(range(4, 5_000)) | {0: 1, 3: 3, 5_000: 5}).items()
    )


def test_member_totals_count_null_dates_null_names_and_duplicates(spark):
    edge_case_rows = [
        campaign(1),
        campaign(1),
        campaign(None, campaign_date=None),
        campaign(2, company=None),
    ]
    for rows, totals in ((edge_case_rows, (4, 3)), ([], (0, 0))):
        assert tuples(
            star.count_campaigns_and_facts(
                star.collect_dimension_members(make_dataframe(spark, "campaigns", rows))
            )
        ) == [totals]


def test_read_changed_returns_rows_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(incremental, "MAX_LAYERS", 2)
    store = IncrementalStore(spark, str(tmp_path))
    store.replace(
        "items", spark.range(0, 3, numPartitions=1).withColumn("state", F.lit("old"))
    )

    def merge_and_read_changed(*rows):
        layer_df = spark.createDataFrame(
            rows, f"id bigint, state string, {DELETED} boolean"
        )
        store.publish({"items": store.merge("items", layer_df, ["id"])})
        return store.read_changed(store.published("items"))

    assert_same_rows(
        merge_and_read_changed((None, "new", False), (1, "new", False)),
        [(None, "new"), (1, "new")],
    )
    assert_same_rows(
        merge_and_read_changed((None, "newer", False), (1, "new", True)),
        [(None, "newer")],
    )
    assert_same_rows(
        merge_and_read_changed((2, "new", False)),
        [(0, "old"), (2, "new"), (None, "newer")],
    )


def test_updated_fact_with_foreign_key_violation_is_not_published(
    spark, tmp_path, monkeypatch
):
    warehouse = create_test_warehouse(
        spark, tmp_path, make_dataframe(spark, "campaigns", [campaign(1)])
    )
    changes = maintenance.write_upserted(
        make_dataframe(spark, "campaign_updates", [update(1, 0, 1)]), warehouse
    )
    original_fact_table = star.fact_table
    original_release = warehouse.release
    monkeypatch.setattr(
        star,
        "fact_table",
        lambda *args: original_fact_table(*args).withColumn("company_id", F.lit(99)),
    )
    with pytest.raises(ConstraintError, match="99 is missing"):
        star_schema.publish_changes(changes, warehouse)
    assert warehouse.release == original_release


def test_history_read_skips_base_table_lookup_for_inserted_versions(
    spark, tmp_path, either_join
):
    store = IncrementalStore(spark, str(tmp_path))
    history.initialize_history(
        make_dataframe(spark, "campaigns", map(campaign, [None, 1, 1, 2, 2])), store
    )
    updates = [update(n, n, 1, roi=3 + n % 2) for n in range(20_000)]
    history.merge_history(make_dataframe(spark, "campaign_updates", updates), store)

    # The change layer is scanned once for its size and once for its rows. Other scans need only its first page.
    with reading_at_most(spark, 50_000):
        actual = (
            store.table(history.VERSIONS)
            .select("campaign_id", "version", "is_current")
            .collect()
        )
    initial_versions = [
        (None, 1, True),
        (1, 1, False),
        (1, 1, False),
        (2, 1, True),
        (2, 1, True),
    ]
    assert_same_rows(
        actual,
        initial_versions
        + [(1, version, version == 20_001) for version in range(2, 20_002)],
    )


def test_deleted_and_reinserted_key_supersedes_original_row(
    spark, tmp_path, monkeypatch, either_join
):
    monkeypatch.setattr(incremental, "MAX_LAYERS", 2)
    store = Warehouse(spark, str(tmp_path))
    store.replace(
        "items", spark.range(20_000).selectExpr("nullif(id, 0) AS id", "'old' AS state")
    )
    deletes = [(key, "old", True, False) for key in (None, 1)]
    inserts = [(key, "new", False, True) for key in (None, 1)]
    rows_after_reinsert = [(None, "new"), (1, "new"), (2, "old")]
    for changes, num_layers, expected in (
        (deletes, 1, [(2, "old")]),
        (inserts, 2, rows_after_reinsert),
        ([], 1, rows_after_reinsert),
    ):
        layer_df = spark.createDataFrame(
            changes, f"id bigint, state string, {DELETED} boolean, {ADDED} boolean"
        )
        store.publish({"items": store.merge("items", layer_df, ["id"], ["id"])})
        assert len(store.published("items").layers) == num_layers
        for df in (store.read(store.published("items")), store.table("items")):
            assert_same_rows(df.filter("id IS NULL OR id < 3"), expected)
