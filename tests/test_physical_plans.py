"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import contextlib
import io
import re

import pytest

from adtally.queries.catalog import discover_queries
from adtally.scaling.joins import BROADCAST_SETTING
from tests.support import settings


@pytest.fixture
def plan(spark, small_data):
    def explain(name):
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            discover_queries()[name].run(spark, small_data).explain("formatted")
        return stdout.getvalue()

    return explain


def parse_operators(plan_text):
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


def parse_scanned_columns(plan_text):
    return sorted(
        sorted(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("engagement_by_campaign_type", ["campaign_type", "engagement_score"]),
        ("campaign_type_share", ["campaign_type"]),
        ("roi_by_cost_bucket", ["acquisition_cost", "roi"]),
        ("monthly_roi_change", ["campaign_date", "roi"]),
        ("correlation_matrix", ["acquisition_cost", "clicks", "impressions", "roi"]),
    ],
)
def test_report_uses_single_scan_with_column_pruning(plan, name, columns):
    assert parse_scanned_columns(plan(name)) == [columns]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("costly_low_roi_campaigns", "GreaterThanOrEqual(acquisition_cost,15000.00)"),
        ("channel_summary", "IsNotNull(channel_used)"),
        ("best_channel_per_audience", "IsNotNull(customer_segment)"),
    ],
)
def test_predicates_are_pushed_down(plan, name, pushed):
    assert pushed in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "campaign_features",
        "roi_cost_sample",
        "top_campaigns_by_roi",
        "top_campaign_per_channel",
        "campaign_rank_in_channel",
    ],
)
def test_campaigns_are_neither_shuffled_nor_sorted(plan, name):
    assert not {"Exchange", "Sort", "Window"} & set(parse_operators(plan(name)))


@pytest.mark.parametrize(
    "name",
    [
        "channel_roi_comparison",
        "conversion_engagement_trend",
        "roi_histogram",
        "daily_active_spend",
        "channel_attribution",
        "conversion_paths",
        "cleaning_policy_comparison",
        "csv_schema_inference",
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(plan, name):
    assert not [
        op
        for op in parse_operators(plan(name))
        if re.search("Cartesian|NestedLoop|Python|Arrow|Pandas", op)
    ]


def test_lookup_above_broadcast_threshold_uses_sort_merge_join(spark, plan):
    with settings(spark, {BROADCAST_SETTING: "100"}):
        assert "SortMergeJoin" in parse_operators(plan("campaign_rank_in_channel"))
