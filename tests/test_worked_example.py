"""End-to-end tests that run the jobs on a small synthetic CSV file and compare with hand-calculated results."""

from decimal import Decimal

import pytest

from adtally.operators import breakdowns, cleaning, profiling
from adtally.plans import reports, star_schema
from adtally.sources import csv_files
from adtally.sources.store import TableStore
from adtally.sources.warehouse import Warehouse
from tests.support import CSV_HEADER, assert_same_rows, tuples

INPUT_CSV = f"""{CSV_HEADER}
1,Acme,Email,Adults,30 days,Web,0.04,"$4,999.99",8.00,North,English,23,160,5,Retail,2021-01-05
2,Acme,Search,Adults,15 days,Web,0.10,"$5,000.00",8.00,North,English,100,1000,7,Retail,2021-01-31
2,Acme,Search,Adults,15 days,Web,0.10,"$5,000.00",8.00,North,English,100,1000,7,Retail,2021-01-31
3,Bolt,Email,Teens,45 days,Video,0.05,"$10,000.00",0.00,South,French,10,0,1,Travel,2021-02-01
4,Bolt,Search,Teens,60 days,Video,0.15,"$15,000.00",2.50,South,French,300,2000,10,Travel,2021-04-10
4,Zeta,Search,Teens,60 days,Video,0.15,"$15,000.00",9.00,South,French,300,2000,10,Travel,2021-04-10
5,Acme,Email,Adults,30 days,,0.02,"$16,174.00",3.75,North,English,,500,3,Retail,2021-04-11
6,Bolt,Display,Adults,soon,Web,0.08,$900.00,-1.00,North,English,67,340,4,Retail,2021-05-01
,Acme,Email,Adults,30 days,Web,0.04,$100.00,1.00,North,English,1,10,1,Retail,2021-06-01
7,Acme,Email,Adults,30 days,Web,0.04,,1.00,North,English,1,10,1,Retail,2021-06-01
8,Acme,Email,Adults,30 days,Web,0.04,$100.00,,North,English,1,10,1,Retail,2021-06-01
"""


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("delivery")
    (source_dir / "1.csv").write_text(INPUT_CSV)
    return str(source_dir)


@pytest.fixture(scope="module")
def raw(spark, source):
    return csv_files.read_records(spark, source)


@pytest.fixture(scope="module")
def stored(spark, raw, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("reports"))
    reports.run_flat_analysis(raw.filter("company = 'Zeta'"), output_dir)
    reports.run_flat_analysis(raw, output_dir)
    return TableStore(spark, output_dir)


def collect_report_column(store, report, column, order_by):
    return [
        None if row[0] is None else str(row[0])
        for row in store.table(report).orderBy(order_by).select(column).collect()
    ]


def test_cleaning(raw, stored):
    assert tuples(profiling.duplicate_count(raw)) == [(11, 1)]
    assert sorted(
        row.campaign_id for row in cleaning.clean_complete(raw).collect()
    ) == [1, 2, 3, 4, 4, 6]
    assert collect_report_column(stored, "campaigns", "company", "campaign_id") == [
        "Acme",
        "Acme",
        "Bolt",
        "Bolt",
        "Acme",
        "Bolt",
    ]
    assert tuples(stored.table("missing_values")) == [(6, 0, 0, 0, 0, 1, 0)]


def test_duplicate_and_invalid_rows_are_rejected_with_reasons(raw, either_join):
    assert_same_rows(
        cleaning.rejected_rows(raw).select(
            "campaign_id", "company", "acquisition_cost", "reason"
        ),
        [
            ("2", "Acme", "$5,000.00", "duplicate_id"),
            ("4", "Zeta", "$15,000.00", "duplicate_id"),
            (None, "Acme", "$100.00", "missing_id"),
            ("7", "Acme", None, "missing_cost"),
            ("8", "Acme", "$100.00", "missing_roi"),
        ],
    )


def test_kpis(stored):
    assert tuples(stored.table("kpi_overall")) == [
        (500, 4000, *map(Decimal, ["3.54", "52073.99", "7.33", "12.50"]))
    ]


def test_features(stored):
    assert collect_report_column(stored, "campaign_features", "ctr", "campaign_id") == [
        "14.38",
        "10.00",
        None,
        "15.00",
        None,
        "19.71",
    ]
    assert collect_report_column(
        stored, "campaign_features", "duration_days", "campaign_id"
    ) == ["30", "15", "45", "60", "30", None]
    buckets = collect_report_column(
        stored, "campaign_features", "cost_bucket", "campaign_id"
    )
    assert [label.split(" (")[0] for label in buckets] == [
        "Low",
        "Medium",
        "High",
        "Very High",
        "Very High",
        "Low",
    ]


def test_trends(stored):
    month_col = "campaign_month"
    assert collect_report_column(stored, "monthly_trend", month_col, month_col) == [
        "2021-01",
        "2021-02",
        "2021-04",
        "2021-05",
    ]
    assert collect_report_column(
        stored, "monthly_trend", "monthly_avg_roi", month_col
    ) == ["8.00", "0.00", "3.13", "-1.00"]
    assert collect_report_column(
        stored, "monthly_running_clicks", "running_total_clicks", month_col
    ) == ["123", "133", "433", "500"]
    assert collect_report_column(
        stored, "monthly_roi_change", "mom_pct_change", month_col
    ) == [None, "-100.00", None, "-131.95"]


def test_dashboard_filters(stored):
    cube_df = breakdowns.dashboard_cube(stored.table("campaigns"))
    web_df = breakdowns.dashboard_view(cube_df, ["campaign_month"], channel_used="Web")
    assert_same_rows(
        web_df.select("campaign_month", "total_clicks"),
        [("2021-01", 123), ("2021-05", 67)],
    )
    assert tuples(
        breakdowns.dashboard_view(cube_df, channel_used=None).select("num_campaigns")
    ) == [(1,)]
    assert tuples(breakdowns.dashboard_view(cube_df).select("num_campaigns")) == [(6,)]
    with pytest.raises(ValueError, match="location"):
        breakdowns.dashboard_view(cube_df, location="North")


def test_top_campaign_per_channel(stored):
    assert collect_report_column(
        stored, "top_campaign_per_channel", "campaign_id", "campaign_id"
    ) == ["1", "2", "4", "5"]


@pytest.mark.parametrize(
    "report",
    [*reports.TOTALS_REPORTS, *reports.TABLE_REPORTS],
    ids=lambda report: report.__name__,
)
def test_stored_report_matches_standalone_run(stored, report):
    expected_df = report(stored.table("campaigns"))
    assert stored.table(report.__name__).dtypes == expected_df.dtypes
    assert_same_rows(stored.table(report.__name__), expected_df)


def test_star_schema(spark, source, tmp_path):
    row_counts = dict(
        tuples(star_schema.refresh_warehouse(spark, source, str(tmp_path)))
    )
    assert (
        row_counts["staging"],
        row_counts["dim_channel"],
        row_counts["fact_campaign_performance"],
    ) == (11, 3, 5)
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.notes["campaigns_without_fact"] == 1
    assert [
        row.campaign_id for row in warehouse.table("vw_top_campaigns").collect()
    ] == [1, 2, 4, 3, 6]
