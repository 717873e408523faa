"""Tests for named queries on small synthetic datasets with hand-calculated expected results.

Quoted numbers are exact decimals. The data covers ties, null and empty labels, rounding midpoints and bin edges.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from adtally.queries.catalog import discover_queries
from adtally.schemas import CAMPAIGN_COLUMNS
from tests.support import (
    assert_same_rows,
    campaign,
    make_staging_row,
    tuples,
    update,
    write_data_folder,
)

LABEL_COLUMNS = (
    "company",
    "campaign_type",
    "target_audience",
    "channel_used",
    "location",
    "language",
    "customer_segment",
)
VALUE_COLUMNS = (
    "acquisition_cost",
    "roi",
    "conversion_rate",
    "clicks",
    "impressions",
    "engagement_score",
    "campaign_date",
)
JAN_1, JAN_2, JAN_30, JAN_31 = (date(2023, 1, day) for day in (1, 2, 30, 31))
NEXT_JAN = date(2024, 1, 15)


def make_labelled_campaign(campaign_id, label, duration, *values):
    overrides = dict.fromkeys(LABEL_COLUMNS, label) | dict(
        zip(VALUE_COLUMNS, values, strict=True)
    )
    return campaign(campaign_id, duration=duration, **overrides)


# Mean ROI is 6.375 / 3 = 2.125 for A, 2.13 for the empty label and -1.005 for the null label.
THREE_GROUPS_TABLES = {
    "campaigns": [
        make_labelled_campaign(
            1, "A", "2 days", "4999.99", "1", "0.01", 10, 100, 1, JAN_1
        ),
        make_labelled_campaign(
            2, "A", "1 week", "5000", "2", "0.0205", 20, 200, 2, JAN_30
        ),
        make_labelled_campaign(
            3, "A", "ongoing", "15000", "3.375", None, None, 300, 2, JAN_31
        ),
        make_labelled_campaign(
            4, "", "0 days", "10000", "4.26", "0.5", 5, 0, 10, NEXT_JAN
        ),
        make_labelled_campaign(5, "", "1", "15000", "0", "0.25", 5, 50, 5, JAN_1),
        make_labelled_campaign(
            6, None, "3 days", "-0.01", "-1.005", None, None, None, None, None
        ),
    ]
}


def make_empty_month_rows(channel):
    return [
        (channel, f"2023-{month:02}", 0, None, None, None, None)
        for month in range(2, 13)
    ]


def build_expected_histogram():
    """Return the expected ROI histogram: 20 bins of width 0.26325 from -1.005 to 4.26."""
    edges = [str(Decimal("-1.005") + Decimal("0.26325") * step) for step in range(21)]
    return [
        (n, edges[n - 1], edges[n], int(n in (1, 4, 8, 12, 17, 20)))
        for n in range(1, 21)
    ]


THREE_GROUPS_EXPECTED = {
    "kpi_totals": [(40, 650, 1.605, "49999.98")],
    "channel_performance": [
        ("A", 30, 600, "2.13", "1.53", "24999.99"),
        ("", 10, 50, "2.13", "37.5", "25000"),
        (None, None, None, "-1.01", None, "-0.01"),
    ],
    "campaign_type_performance": [
        ("A", "2.13", 30, 3),
        ("", "2.13", 10, 2),
        (None, "-1.01", None, 1),
    ],
    "segment_performance": [
        ("A", "2.13", "1.53", 30),
        ("", "2.13", "37.5", 10),
        (None, "-1.01", None, None),
    ],
    "location_performance": [
        ("A", "2.13", "24999.99"),
        ("", "2.13", "25000"),
        (None, "-1.01", "-0.01"),
    ],
    "audience_performance": [
        ("A", 3, "2.13", "1.53", 30),
        ("", 2, "2.13", "37.5", 10),
        (None, 1, "-1.01", None, None),
    ],
    "language_performance": [
        ("A", 3, "2.13", 600),
        ("", 2, "2.13", 50),
        (None, 1, "-1.01", None),
    ],
    "engagement_by_channel": [
        ("", "7.5", "2.13"),
        ("A", "1.67", "2.13"),
        (None, None, "-1.01"),
    ],
    "engagement_by_campaign_type": [("", "7.5"), ("A", "1.67"), (None, None)],
    "engagement_distribution": [
        (None, 1, "-1.01"),
        (1, 1, "1"),
        (2, 2, "2.69"),
        (5, 1, "0"),
        (10, 1, "4.26"),
    ],
    "roi_by_cost_bucket": [
        ("High (10K-15K)", 1, "4.26"),
        ("Medium (5K-10K)", 1, "2"),
        ("Very High (15K+)", 2, "1.69"),
        ("Low (<5K)", 2, "0"),
    ],
    "campaign_type_share": [("A", 3, "50"), ("", 2, "33.33"), (None, 1, "16.67")],
    "campaign_type_roi_rank": [("", "2.13", 1), ("A", "2.13", 2), (None, "-1.01", 3)],
    "cost_roi_frontier": [
        (1, "A", "A", "4999.99", "1"),
        (2, "A", "A", "5000", "2"),
        (3, "A", "A", "15000", "3.375"),
        (4, "", "", "10000", "4.26"),
    ],
    "costly_low_roi_campaigns": [(5, "", "", "", "15000", "0", 2, "2.13")],
    "company_scorecard": [
        ("", 2, "25000", 1, "2.13", "2.13", 1, ""),
        ("A", 3, "24999.99", 2, "2.13", "2", 1, "A"),
    ],
    "roi_cost_grid": [
        (-1000, "-1.5", 1),
        (4000, "1", 1),
        (5000, "2", 1),
        (10000, "4", 1),
        (15000, "0", 1),
        (15000, "3", 1),
    ],
    "roi_histogram": build_expected_histogram(),
    "channel_roi_comparison": [
        ("", "A", 2, 3, 2.13, 2.125, math.sqrt(9.0738 / 2 + 1.421875 / 3), False)
    ],
    "conversion_engagement_trend": [
        ("A", "2023-01", 3, "1.53", "1.67", None, None),
        *make_empty_month_rows("A"),
        ("A", "2024-01", 0, None, None, "1.53", "1.67"),
        ("", "2023-01", 1, "25", "5", None, None),
        *make_empty_month_rows(""),
        ("", "2024-01", 1, "50", "10", "25", "5"),
    ],
    "daily_active_spend": [
        ("A", JAN_1, 1, 2499.995),
        ("A", JAN_2, 1, 2499.995),
        ("A", JAN_30, 1, 5000.0),
        ("", JAN_1, 1, 15000.0),
    ],
    # January 1 is inside the rolling window on January 30 (29 days later), but not on January 31 (30 days later).
    "company_rolling_kpis": [
        ("A", JAN_1, 1, 10, "4999.99", "1"),
        ("A", JAN_30, 2, 30, "9999.99", "1.5"),
        ("A", JAN_31, 2, 20, "20000", "2.69"),
        ("", JAN_1, 1, 5, "15000", "0"),
        ("", NEXT_JAN, 1, 5, "10000", "4.26"),
    ],
    "dim_date": [
        (JAN_1, 2023, 1, "January", 1, "Sunday"),
        (JAN_30, 2023, 1, "January", 30, "Monday"),
        (JAN_31, 2023, 1, "January", 31, "Tuesday"),
        (NEXT_JAN, 2024, 1, "January", 15, "Monday"),
    ],
    "vw_channel_performance": [
        ("A", 30, 600, "2.13", "1.53"),
        ("", 10, 50, "2.13", "37.5"),
    ],
    "vw_monthly_trend": [
        (2023, 1, "January", 35, "1.59"),
        (2024, 1, "January", 5, "4.26"),
    ],
    "stream_monthly_trend": [
        ("A", "2023-01", 3, 30, "24999.99", "2.13"),
        ("", "2023-01", 1, 5, "15000", "0"),
        ("", "2024-01", 1, 5, "10000", "4.26"),
        (None, None, 1, None, "-0.01", "-1.01"),
    ],
}

# Web has 11 campaigns and Video has 10, both with a mean ROI of 2. Mail has a higher ROI but only 9 campaigns.
CHANNEL_ROIS = (
    [("Web", roi) for roi in (-3, -2, 1, 1, 2, 2, 2, 3, 3, 6, 7)]
    + [("Video", 2)] * 10
    + [("Mail", 6)] * 9
)
TIES_TABLES = {
    "campaigns": [
        campaign(30 - n, company=f"C{30 - n:02}", channel_used=channel, roi=roi)
        | ({"location": None} if n == 0 else {"campaign_date": None} if n == 1 else {})
        for n, (channel, roi) in enumerate(CHANNEL_ROIS)
    ]
}
TIES_EXPECTED = {
    "best_channel_per_audience": [
        ("Adults", "Retail", "Web", 11, "2", "3.2"),
        ("Adults", "Retail", "Video", 10, "2", "3.2"),
    ],
    "top_campaigns_by_roi": [(20, "C20", "Email", "Web", "7", 100, "1000")]
    + [(n, f"C0{n}", "Email", "Mail", "6", 100, "1000") for n in range(1, 10)],
    "top_companies_by_roi": [("C20", "7", 1)]
    + [(f"C0{n}", "6", 1) for n in range(1, 10)],
    # Web's IQR fences are -2 and 6. Values exactly on a fence are not outliers.
    "roi_spread_by_channel": [
        ("Web", 11, "1", "2", "3", 1, 1),
        ("Video", 10, "2", "2", "2", 0, 0),
        ("Mail", 9, "6", "6", "6", 0, 0),
    ],
    "profile_head": [
        tuple(campaign(n, company=f"C0{n}", channel_used="Mail", roi="6").values())
        for n in range(1, 6)
    ],
    "star_reconciliation": [
        ("Web", 11, 10, 1, 1, "11000", "10000", "1000"),
        ("Video", 10, 10, 0, 0, "10000", "10000", "0"),
        ("Mail", 9, 9, 0, 0, "9000", "9000", "0"),
    ],
}

DATA_QUALITY_TABLES = {
    "campaigns": [campaign(1), campaign(2, location=None)],
    "campaign_staging": [
        make_staging_row(0),
        make_staging_row(0),
        make_staging_row(0, roi="1", company="x" * 101, language="é" * 30),
        make_staging_row(5, roi="9999.99995", clicks="2147483648"),
        make_staging_row(6, roi="4", clicks="NA", campaign_date="2023-02-30"),
        make_staging_row(None),
    ],
    "companies": [
        {"company_id": n, "company_name": name}
        for n, name in enumerate(["A", "a", "", "", None, None])
    ],
    "campaign_updates": [
        *[update(1, 0, 7, delay=1, location="")] * 2,
        update(2, 23.99, 7, delay=1.001, company="acme", campaign_date=JAN_1),
        update(3, 24, None, company=None),
    ],
}
VIOLATION_COUNTS = {"company": 1, "roi": 1, "clicks": 2, "campaign_date": 1}
DATA_QUALITY_EXPECTED = {
    "check_primary_key": [(0, 3), (None, 1)],
    "check_unique_names": [("", 2)],
    "check_foreign_keys": [
        (1, 7, "location", ""),
        (2, 7, "company", "acme"),
        (2, 7, "campaign_date", "2023-01-01"),
    ],
    "check_column_domains": [
        (name, VIOLATION_COUNTS.get(name, 0)) for name in CAMPAIGN_COLUMNS[1:]
    ],
    "clean_drop_duplicates": [
        tuple(row.values()) for row in DATA_QUALITY_TABLES["campaign_staging"][1:]
    ],
    # Among the rows with id 0, the Acme row sorts first because company is compared before ROI.
    "cleaning_policy_comparison": [
        ("required", 2, 4, 100, 2000, "2000", 3.0),
        ("complete", 2, 4, 200, 2000, "2000", 1.5),
    ],
    "stream_daily_feed_monitor": [
        (date(2023, 3, 1), 2, 1, 1, 0),
        (date(2023, 3, 2), 1, 0, 0, 1),
    ],
}

CASES = [
    (THREE_GROUPS_TABLES, THREE_GROUPS_EXPECTED),
    (TIES_TABLES, TIES_EXPECTED),
    (DATA_QUALITY_TABLES, DATA_QUALITY_EXPECTED),
]
EXPECTED_RESULTS = {
    name: rows
    for _, expected_by_query in CASES
    for name, rows in expected_by_query.items()
}
FULLY_ORDERED_QUERIES = {
    "engagement_by_channel",
    "engagement_by_campaign_type",
    "engagement_distribution",
    "roi_by_cost_bucket",
    "campaign_type_share",
    "vw_monthly_trend",
    "top_campaigns_by_roi",
    "top_companies_by_roi",
    "profile_head",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, data_dir):
        return discover_queries()[name].run(spark, data_dir).toArrow()

    datasets = [
        (write_data_folder(tmp_path_factory.mktemp("case"), tables), expected)
        for tables, expected in CASES
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name, data_dir)
            for data_dir, expected in datasets
            for name in expected
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(results, name):
    actual = results[name].result()
    decimal_units = [
        Decimal(1).scaleb(-dtype.scale) if hasattr(dtype, "scale") else None
        for dtype in actual.schema.types
    ]
    expected = [
        [
            Decimal(value) + 0 * unit if unit and value else value
            for value, unit in zip(row, decimal_units, strict=True)
        ]
        for row in EXPECTED_RESULTS[name]
    ]
    assert_same_rows(tuples(actual), expected, ordered=name in FULLY_ORDERED_QUERIES)
