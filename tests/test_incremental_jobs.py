"""Tests that incremental updates match a full rebuild, at a cost proportional to the changed data."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally.operators import star
from adtally.operators.constraints import ConstraintError
from adtally.plans import history, loads, maintenance, star_schema
from adtally.queries import sql_parts as sql
from adtally.queries import warehouse as queries
from adtally.scaling.ranges import build_range_filter
from adtally.sources.incremental import IncrementalStore, semi_join_filter
from adtally.sources.tables import read_table
from adtally.sources.warehouse import Warehouse
from adtally.streaming import kpis
from tests.support import (
    Stopped,
    assert_same_rows,
    timestamp_at,
    campaign,
    make_dataframe,
    run_sql,
    settings,
    stop,
    tuples,
    update,
)


def create_test_warehouse(spark, folder, campaigns_df):
    warehouse = Warehouse(spark, str(folder))
    star_schema.build_star_schema(
        warehouse.replace(loads.CAMPAIGN_TABLE, campaigns_df), warehouse
    )
    return warehouse


def collect_operator_metrics(df, operator, metric):
    """Run `df` with AQE disabled and return `metric` for each plan node whose description contains `operator`."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
        stack, values = [df._jdf.queryExecution().executedPlan()], []
    while stack:
        node = stack.pop()
        stack += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if operator in node.simpleString(100):
            values.append(node.metrics().apply(metric).value())
    return values


@pytest.mark.parametrize(
    "value",
    [
        "id * 9007199254740993",
        "date_add(DATE '2023-01-01', int(id))",
        "concat('it\\'s ', lpad(id + 500, 4, '0'))",
    ],
)
def test_range_filter_covers_all_intervals_and_excludes_largest_gaps(spark, value):
    rng = random.Random(1)
    starts = [base + rng.randrange(40) for base in (-480, 0, 400) for _ in range(6)]
    intervals_df = spark.range(-500, 500).selectExpr(
        "id", f"{value} AS low", f"{value.replace('id', '(id + 2)')} AS high"
    )
    filtered_df = intervals_df.filter(
        build_range_filter(
            "low",
            intervals_df.filter(F.col("id").isin(starts)).drop("id"),
            max_ranges=8,
        )
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert {
        start + offset for start in starts for offset in range(3)
    } <= matched_ids and len(matched_ids) <= 3 * 42


def test_rows_scanned_by_lookup_do_not_scale_with_table_size(spark, tmp_path):
    store = IncrementalStore(spark, str(tmp_path))
    rows_scanned = []
    keys_df = spark.createDataFrame(
        [(key,) for key in range(50, 2_000_000, 400_000)], "id bigint"
    )
    for name, step in (("small", 10), ("large", 1)):
        matched_df = store.read(
            store.append(name, spark.range(0, 2_000_000, step), order=["id"]),
            semi_join_filter(keys_df, ["id"]),
        )
        rows_scanned.append(
            sum(collect_operator_metrics(matched_df, "FileScan", "numOutputRows"))
        )
        assert matched_df.count() == 5
    assert rows_scanned[1] <= 1.5 * rows_scanned[0] <= 20_000


def test_single_row_upsert_writes_one_row_and_duplicate_keys_are_not_committed(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace(
        loads.CAMPAIGN_TABLE,
        make_dataframe(spark, "campaigns", map(campaign, range(50))),
    )
    files_before = set(tmp_path.rglob("*.parquet"))
    upserted_df = maintenance.upsert_campaigns(
        make_dataframe(spark, "campaign_updates", [update(1, 0, 7, roi=9)]), warehouse
    )
    assert tuples(
        upserted_df.filter("roi = 9").select("campaign_id", "last_update_id")
    ) == [(7, 1)]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in set(tmp_path.rglob("*.parquet")) - files_before
        )
        == 1
    )

    with pytest.raises(ConstraintError, match="99 is repeated"):
        loads.write_changes(
            make_dataframe(spark, "campaigns", [campaign(99), campaign(99, roi=1)]),
            warehouse,
        )
    assert Warehouse(spark, str(tmp_path)).table(loads.CAMPAIGN_TABLE).count() == 50


def test_batched_upserts_match_star_schema_rebuild_and_preserve_surrogate_keys(
    spark, awkward_data, tmp_path
):
    warehouse = create_test_warehouse(
        spark, tmp_path, read_table(spark, awkward_data, "campaigns")
    )
    initial_companies = set(tuples(warehouse.table("dim_company")))
    for batch_filter in ("update_id >= 150", "update_id < 200"):
        updates_df = read_table(spark, awkward_data, "campaign_updates").filter(
            batch_filter
        )
        star_schema.publish_changes(
            maintenance.write_upserted(updates_df, warehouse), warehouse
        )

    rebuild_sql = f"SELECT * FROM ({queries.CAMPAIGN_UPSERT_SQL})"
    for view in ("vw_top_campaigns", "vw_channel_performance", "vw_monthly_trend"):
        view_sql = getattr(queries, f"{view.upper()}_SQL").replace(
            "FROM campaigns", f"FROM ({rebuild_sql})"
        )
        assert_same_rows(warehouse.table(view), run_sql(view_sql, awkward_data))
    assert initial_companies <= set(tuples(warehouse.table("dim_company")))
    campaigns_without_fact = run_sql(
        f"{rebuild_sql} WHERE NOT {sql.HAS_NAMES}", awkward_data
    )
    assert warehouse.notes["campaigns_without_fact"] == campaigns_without_fact.num_rows


def test_upsert_publishes_dimension_and_fact_changes_atomically(
    spark, tmp_path, monkeypatch
):
    campaigns = [campaign(1), campaign(2), campaign(3, location=None)]
    warehouse = create_test_warehouse(
        spark, tmp_path, make_dataframe(spark, "campaigns", campaigns)
    )
    updates = [
        update(1, 0, 1, company=None),
        update(2, 0, 3, company="Bolt", campaign_date=date(2024, 2, 29)),
    ]
    updates_df = make_dataframe(spark, "campaign_updates", updates)
    initial_release = warehouse.release
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Warehouse, "publish", stop)
        star_schema.publish_changes(
            maintenance.write_upserted(updates_df, warehouse), warehouse
        )
    assert_same_rows(
        warehouse.table(loads.CAMPAIGN_TABLE),
        make_dataframe(spark, "campaigns", campaigns),
    )

    star_schema.publish_changes(
        maintenance.write_upserted(updates_df, warehouse), warehouse
    )
    assert warehouse.release == initial_release + 1
    assert tuples(
        warehouse.table("vw_top_campaigns")["campaign_id", "company_name"]
    ) == [(2, "Acme"), (3, "Bolt")]
    company_ids = {name: key for key, name in tuples(warehouse.table("dim_company"))}
    assert (
        company_ids.pop("Acme") == 1
        and company_ids.keys() == {None, "Bolt"}
        and set(company_ids.values()) == {2, 3}
    )
    assert_same_rows(
        warehouse.table("dim_date")["date_id",],
        [(date(2023, 1, 5),), (date(2024, 2, 29),)],
    )


def test_skewed_company_key_avoids_shuffle_and_month_filter_prunes_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(star, "MAX_LARGE_COMPANIES", 1)
    rows = [
        campaign(n, company=str(n % 3 and n), campaign_date=date(2023, 1 + n % 2, 1))
        for n in range(3000)
    ]
    warehouse = create_test_warehouse(
        spark, tmp_path, make_dataframe(spark, "campaigns", rows)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        view_df = warehouse.table("vw_top_campaigns")
        rows_shuffled = collect_operator_metrics(
            view_df, "Exchange hashpartitioning(company_id", "shuffleRecordsWritten"
        )
    assert view_df.count() == 3000 and max(rows_shuffled) <= 2001
    february_df = warehouse.table(star.FACT).filter("month_id = 202302")
    assert (
        collect_operator_metrics(february_df, "FileScan", "numPartitions") == [1]
        and february_df.count() == 1500
    )


def test_batched_history_merges_match_full_rebuild(spark, awkward_data, tmp_path):
    store = IncrementalStore(spark, str(tmp_path))
    updates_df = read_table(spark, awkward_data, "campaign_updates")
    history.initialize_history(read_table(spark, awkward_data, "campaigns"), store)
    for batch_filter in ("update_id % 2 = 0", "update_id % 2 = 1 OR update_id < 99"):
        merged_df = history.merge_history(updates_df.filter(batch_filter), store)
    assert_same_rows(
        merged_df, run_sql(queries.CAMPAIGN_VERSION_HISTORY_SQL, awkward_data)
    )


def test_late_updates_open_and_close_versions(spark, tmp_path):
    store = IncrementalStore(spark, str(tmp_path))
    history.initialize_history(make_dataframe(spark, "campaigns", [campaign(7)]), store)

    def merge_updates(*updates):
        versions_df = history.merge_history(
            make_dataframe(spark, "campaign_updates", updates), store
        ).orderBy("version")
        return tuples(
            versions_df.select(
                "version", "roi", "update_id", "valid_from", "valid_to", "is_current"
            )
        )

    initial_history = [(1, 2, None, None, None, True)]
    assert merge_updates(update(1, 9, 7)) == initial_history
    assert merge_updates(update(2, 5, 7, roi=3)) == [
        (1, 2, None, None, timestamp_at(5), False),
        (2, 3, 2, timestamp_at(5), timestamp_at(9), False),
        (3, 2, 1, timestamp_at(9), None, True),
    ]
    assert [
        history.as_of(store.table(history.VERSIONS), timestamp_at(hour)).first().roi
        for hour in (4, 5, 9)
    ] == [2, 3, 2]
    assert merge_updates(update(3, 5, 7)) == initial_history


def test_small_state_session_does_not_modify_shared_session(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": "33", "spark.sql.ansi.enabled": "false"}
    ):
        stream_session = kpis.small_state_session(spark)
        assert [
            session.conf.get("spark.sql.shuffle.partitions")
            for session in (spark, stream_session)
        ] == ["33", "8"]
        assert stream_session.conf.get("spark.sql.ansi.enabled") == "false"
