"""Tests that the batch jobs validate their output, recover from interruptions, and are idempotent."""

from collections import defaultdict
from datetime import date

import pytest

from adtally.operators import star
from adtally.operators.constraints import ConstraintError, TableKeys, key_violations
from adtally.plans import loads, maintenance, reports, star_schema
from adtally.queries import loading
from adtally.queries import sql_parts as sql
from adtally.queries import warehouse as queries
from adtally.sources.incremental import IncrementalStore
from adtally.sources.store import TableStore
from adtally.sources.tables import read_table
from adtally.sources.warehouse import Warehouse
from tests import plain_python
from tests.support import (
    Stopped,
    assert_same_rows,
    campaign,
    make_csv_text,
    make_dataframe,
    run_sql,
    make_staging_row,
    stop,
    tuples,
    update,
    make_zip_archive,
)


def test_key_violations_detects_duplicate_null_and_orphan_keys(spark):
    tables = {
        "dim": spark.createDataFrame(
            [(1, "a"), (1, "b"), (None, "b"), (2, None), (3, None)],
            "id int, name string",
        ),
        "fact": spark.createDataFrame(
            [(10, 2), (11, 2), (12, None), (13, 9)], "id int, dim_id int"
        ),
    }
    keys = {
        "dim": TableKeys("id", unique=["name"]),
        "fact": TableKeys("id", foreign={"dim_id": "dim"}),
    }
    expected = [
        ("dim.id", "1", "repeated"),
        ("dim.id", None, "null"),
        ("dim.name", "b", "repeated"),
        ("dim.id", "9", "missing"),
    ]
    assert_same_rows(key_violations(tables, keys), expected)


def test_load_overwrites_table_and_reports_missing_values(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    staging_rows = [
        make_staging_row(1, company=None),
        make_staging_row(1, company="Zeta", clicks="many"),
        make_staging_row(1, company="A", roi="TBD"),
    ]
    for _ in range(2):
        loaded_df = loads.load_campaigns(
            make_dataframe(spark, "campaign_staging", staging_rows), warehouse
        )
        assert tuples(loaded_df.select("company")) == [("Zeta",)]
    checks = warehouse.notes["load_checks"]
    assert (
        checks["total_rows"],
        checks["missing_clicks"],
        checks["missing_company"],
    ) == (1, 1, 0)


def test_append_after_partial_load_inserts_only_new_rows(spark, tmp_path):
    Warehouse(spark, str(tmp_path)).replace(
        "campaigns", make_dataframe(spark, "campaigns", [campaign(1, roi=1)])
    )
    staging_rows = [
        make_staging_row(2),
        make_staging_row(1, roi="9"),
        make_staging_row(0),
    ]
    for batch in (staging_rows[:1], staging_rows, staging_rows):
        result_df = loads.append_campaigns(
            make_dataframe(spark, "campaign_staging", batch),
            Warehouse(spark, str(tmp_path)),
        )
    assert sorted(tuples(result_df.select("campaign_id", "roi"))) == [
        (0, 2),
        (1, 1),
        (2, 2),
    ]


def test_name_dimensions_assign_one_surrogate_key_per_value(spark, awkward_data):
    campaigns = plain_python.read_table_rows(awkward_data, "campaigns")
    members = queries.name_dimensions(spark, awkward_data).collect()
    for dimension in star.NAME_DIMENSIONS:
        dimension_members = [row for row in members if row.dimension == dimension.table]
        names = {row[dimension.source] for row in campaigns}
        assert {row.member_name for row in dimension_members} == names
        assert sorted(row.member_id for row in dimension_members) == list(
            range(1, len(names) + 1)
        )


def test_fact_foreign_keys_resolve_to_source_names(spark, awkward_data, either_join):
    facts_df = queries.star_schema_build(spark, awkward_data)
    ctr = sql.ratio("100 * CAST(clicks AS BIGINT)", "CAST(impressions AS BIGINT)")
    expected_sql = f"""
        SELECT campaign_id, campaign_date, target_audience, customer_segment, language, {sql.DURATION_DAYS}, clicks,
               impressions, conversion_rate, acquisition_cost, roi, engagement_score, TRY_CAST({ctr} AS DECIMAL(6, 2)),
               company, channel_used, campaign_type, location
        FROM campaigns WHERE {sql.HAS_NAMES}"""
    assert_same_rows(
        facts_df.drop(*[dimension.id for dimension in star.NAME_DIMENSIONS]),
        run_sql(expected_sql, awkward_data),
    )


def test_star_schema_with_key_violation_is_not_published(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    star_schema.build_star_schema(
        make_dataframe(spark, "campaigns", [campaign(1)]), warehouse
    )
    with pytest.raises(ConstraintError, match="campaign_id = 2 is repeated"):
        star_schema.build_star_schema(
            make_dataframe(
                spark, "campaigns", [campaign(2), campaign(2, company="Bolt")]
            ),
            warehouse,
        )
    assert tuples(warehouse.table("dim_company")) == [(1, "Acme")]
    assert tuples(
        warehouse.table("vw_top_campaigns").select("campaign_id", "company_name")
    ) == [(1, "Acme")]


def test_refresh_resumes_after_each_interruption_and_restarts_after_success(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "source"
    warehouse_dir = str(tmp_path / "warehouse")
    source_dir.mkdir()
    (source_dir / "1.csv").write_text(
        make_csv_text(
            make_staging_row("1"),
            make_staging_row("1"),
            make_staging_row("2", location=None),
        )
    )
    for target, stage in [
        (loads, "write_campaigns"),
        (star, "fact_table"),
        (Warehouse, "publish"),
    ]:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(target, stage, stop)
            star_schema.refresh_warehouse(spark, str(source_dir), warehouse_dir)
        assert not TableStore(spark, warehouse_dir).tables

    row_counts = dict(
        tuples(star_schema.refresh_warehouse(spark, str(source_dir), warehouse_dir))
    )
    assert (
        row_counts["staging"],
        row_counts["campaigns"],
        row_counts["dim_location"],
        row_counts["vw_top_campaigns"],
    ) == (3, 2, 2, 1)
    assert (
        len(list((tmp_path / "warehouse" / "staging").iterdir())) == 1
    ), "finished stages were not repeated"
    assert (
        dict(
            tuples(star_schema.refresh_warehouse(spark, str(source_dir), warehouse_dir))
        )
        == row_counts
    )


def test_refresh_does_not_resume_when_source_files_change(spark, tmp_path, monkeypatch):
    source_dir = tmp_path / "source"
    warehouse_dir = str(tmp_path / "warehouse")
    source_dir.mkdir()
    (source_dir / "1.csv").write_text(make_csv_text(make_staging_row("1")))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(loads, "write_campaigns", stop)
        star_schema.refresh_warehouse(spark, str(source_dir), warehouse_dir)
    (source_dir / "2.csv").write_text(make_csv_text(make_staging_row("2")))
    assert (
        dict(
            tuples(star_schema.refresh_warehouse(spark, str(source_dir), warehouse_dir))
        )["campaigns"]
        == 2
    )


def test_upsert_result_is_independent_of_batching(
    spark, awkward_data, tmp_path, monkeypatch
):
    campaigns_df = read_table(spark, awkward_data, "campaigns")
    updates_df = read_table(spark, awkward_data, "campaign_updates")
    TableStore(spark, str(tmp_path)).replace("campaigns", campaigns_df)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(TableStore, "publish", stop)
        maintenance.upsert_campaigns(updates_df, IncrementalStore(spark, str(tmp_path)))
    assert_same_rows(TableStore(spark, str(tmp_path)).table("campaigns"), campaigns_df)

    for batch_filter in ("update_id >= 150", "update_id < 200", "update_id < 50"):
        merged_df = maintenance.upsert_campaigns(
            updates_df.filter(batch_filter), IncrementalStore(spark, str(tmp_path))
        )
    assert_same_rows(
        merged_df.drop("last_updated_at"),
        run_sql(queries.CAMPAIGN_UPSERT_SQL, awkward_data),
    )


def test_new_company_ids_continue_from_max_existing_id(spark, awkward_data):
    existing_rows = [
        tuple(row.values())
        for row in plain_python.read_table_rows(awkward_data, "companies")
    ]
    source_names = {
        row["company"]
        for row in plain_python.read_table_rows(awkward_data, "campaigns")
    }
    new_names = source_names - {name for _, name in existing_rows}
    members = queries.company_dimension_upsert(spark, awkward_data).collect()
    inserted_rows = [row for row in members if row.is_new]
    max_id = max(key for key, _ in existing_rows)
    assert_same_rows([row[:2] for row in members if not row.is_new], existing_rows)
    assert {row.company_name for row in inserted_rows} == new_names
    assert sorted(row.company_id for row in inserted_rows) == list(
        range(max_id + 1, max_id + 1 + len(new_names))
    )


def test_upsert_into_empty_company_dimension_starts_ids_at_one_and_is_idempotent(
    spark, tmp_path
):
    store = IncrementalStore(spark, str(tmp_path))
    campaigns_df = make_dataframe(
        spark, "campaigns", [campaign(1), campaign(2, company=None)]
    )
    store.replace(maintenance.COMPANIES, make_dataframe(spark, "companies", []))
    assert tuples(maintenance.add_new_companies(campaigns_df, store)) == [
        (1, "Acme", True)
    ]
    assert tuples(maintenance.add_new_companies(campaigns_df, store)) == [
        (1, "Acme", False)
    ]


def test_summary_refresh_reports_change_type_per_group(spark, tmp_path):
    campaigns_df = make_dataframe(
        spark,
        "campaigns",
        [campaign(1), campaign(2, company="Bolt"), campaign(3, company="Same")],
    )
    updates = [
        update(1, 0, 1, clicks=None),
        update(2, 0, 2, company=None, campaign_date=date(2023, 2, 1)),
        update(3, 0, 3, company="Same"),
    ]
    store = IncrementalStore(spark, str(tmp_path))
    for _ in range(2):
        maintenance.build_summary(campaigns_df, store)
        changes_df = maintenance.refresh_summary(
            campaigns_df, make_dataframe(spark, "campaign_updates", updates), store
        )
        assert_same_rows(
            changes_df.select(
                "company",
                "campaign_month",
                "change_type",
                "num_campaigns",
                "total_clicks",
            ),
            [
                ("Acme", "2023-01", "update", 1, 0),
                ("Bolt", "2023-01", "delete", 0, 0),
                (None, "2023-02", "insert", 1, 100),
            ],
        )


def test_incremental_summary_refresh_matches_full_rebuild(
    spark, awkward_data, tmp_path
):
    campaigns_df = read_table(spark, awkward_data, "campaigns")
    updates_df = read_table(spark, awkward_data, "campaign_updates")
    maintenance.build_summary(campaigns_df, IncrementalStore(spark, str(tmp_path)))
    for batch_filter in ("update_id >= 150", "update_id < 200", "true"):
        changes_df = maintenance.refresh_summary(
            campaigns_df,
            updates_df.filter(batch_filter),
            IncrementalStore(spark, str(tmp_path)),
        )
    assert changes_df.isEmpty(), "the last batch only repeats earlier ones"
    rebuild_sql = f"""
        SELECT company, {sql.MONTH}, count(*), {sql.total("coalesce(clicks, 0)")}, sum(acquisition_cost), sum(roi)
        FROM ({queries.CAMPAIGN_UPSERT_SQL}) GROUP BY 1, 2"""
    assert_same_rows(
        IncrementalStore(spark, str(tmp_path)).table(maintenance.SUMMARY),
        run_sql(rebuild_sql, awkward_data),
    )


def test_exploration_kpis_match_python_reference(spark, awkward_data):
    metrics_by_period = defaultdict(list)
    for row in plain_python.read_complete_archive_rows(awkward_data):
        for period in ("all", f"{row['campaign_date']:%Y-%m}"):
            metrics_by_period[period].append(
                (
                    1,
                    row["clicks"],
                    row["impressions"],
                    row["roi"],
                    row["acquisition_cost"],
                )
            )
    sums = {
        period: map(sum, zip(*rows, strict=True))
        for period, rows in metrics_by_period.items()
    }
    expected = [
        (period, n, clicks, impressions, float(roi) / n, cost)
        for period, (n, clicks, impressions, roi, cost) in sums.items()
    ]
    assert_same_rows(loading.exploration_run(spark, awkward_data), expected)


def test_exploration_writes_all_outputs_and_overwrites_on_rerun(spark, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = str(tmp_path / "output")
    source_dir.mkdir()
    for rows in (
        [make_staging_row("9")],
        [
            make_staging_row("1"),
            make_staging_row("1"),
            make_staging_row("1", roi="4"),
            make_staging_row("2", clicks="NA"),
        ],
    ):
        (source_dir / "1.zip").write_bytes(
            make_zip_archive({"a.csv": make_csv_text(*rows)})
        )
        reports.run_exploration(spark, str(source_dir), output_dir)
    store = TableStore(spark, output_dir)
    assert tuples(store.table("duplicate_count")) == [(4, 1)]
    incomplete_columns_df = store.table("column_profile").filter("n_missing > 0")
    assert tuples(incomplete_columns_df.select("column_name", "n_rows")) == [
        ("clicks", 4)
    ]
    assert tuples(
        store.table("describe").filter("column_name = 'roi'").select("n_values", "p25")
    ) == [(2, 2.5)]
    assert tuples(
        store.table("top_campaigns").orderBy("place").select("label", "roi")
    ) == [("1", 4), ("1", 2)]
    expected_counts = {
        loads.CLEANED_EXPORT: 2,
        "channel_summary": 1,
        "campaign_type_summary": 1,
        "correlation_matrix": 25,
        "monthly_clicks": 1,
    }
    assert {
        name: store.table(name).count() for name in expected_counts
    } == expected_counts
