"""Tests that every named query with reference SQL returns the same columns, types and rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adtally.queries.catalog import discover_queries
from adtally.scaling.joins import BROADCAST_SETTING
from tests.support import assert_same_rows, run_sql, settings

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if query.sql
}

ORDERED_QUERIES = {
    "profile_head",
    "channel_performance",
    "campaign_type_performance",
    "roi_by_cost_bucket",
    "segment_performance",
    "location_performance",
    "audience_performance",
    "language_performance",
    "engagement_by_channel",
    "engagement_by_campaign_type",
    "engagement_distribution",
    "campaign_type_share",
    "channel_summary",
    "campaign_type_summary",
    "monthly_trend",
    "monthly_clicks",
    "monthly_running_clicks",
    "monthly_roi_change",
    "top_campaigns_by_roi",
    "top_companies_by_roi",
    "vw_monthly_trend",
    "vw_top_campaigns",
}

# Disable broadcast joins, use a time zone with DST transitions in the data's range, and allow silent overflows.
ADVERSE_SESSION_CONFIG = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.ansi.enabled": "false",
}


def run_queries_concurrently(spark, data_dir, names):
    """Run queries concurrently, as small ones mostly wait. Errors are raised in the test that reads the future."""
    queries = discover_queries()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda run_query: run_query(spark, data_dir).toArrow(),
                queries[name].run,
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(spark, small_data):
    return run_queries_concurrently(spark, small_data, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_data):
    with settings(spark, ADVERSE_SESSION_CONFIG):
        return run_queries_concurrently(spark, awkward_data, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def empty_results(spark, empty_data):
    return run_queries_concurrently(spark, empty_data, discover_queries())


def assert_matches_sql(name, results, data_dir):
    actual = results[name].result()
    expected = run_sql(QUERIES_WITH_SQL[name].sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected, ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_data(sample_results, small_data, name):
    assert_matches_sql(name, sample_results, small_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_adverse_session_config(
    awkward_results, awkward_data, name
):
    assert_matches_sql(name, awkward_results, awkward_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(empty_results, empty_data, name):
    assert_matches_sql(name, empty_results, empty_data)


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - QUERIES_WITH_SQL.keys())
)
def test_queries_without_sql_handle_empty_tables(empty_results, name):
    expected_counts = {"exploration_run": 1, "roi_driver_regression": 6}
    assert empty_results[name].result().num_rows == expected_counts.get(name, 0)
