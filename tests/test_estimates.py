"""Check that sketches and sampling stay within their documented error bounds relative to exact counts."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from adtally.operators import correlation, distribution, sketches
from adtally.schemas import MEASURE_COLUMNS
from adtally.sources.tables import read_table
from tests import plain_python
from tests.support import assert_same_rows


@pytest.fixture(params=["medium_data", "awkward_data"])
def table(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return read_table(spark, data_dir, "campaigns").repartition(
        5
    ), plain_python.read_table_rows(data_dir, "campaigns")


def test_approx_quartiles_are_within_rank_error_bound(table):
    campaigns, rows = table
    estimates = sketches.approx_quartiles(campaigns).collect()
    assert len(estimates) == len({row["channel_used"] for row in rows}) * len(
        MEASURE_COLUMNS
    )
    for channel, column, count, *quartiles in estimates:
        values = [
            float(row[column])
            for row in rows
            if row["channel_used"] == channel and row[column] is not None
        ]
        assert count == len(values)
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            assert (
                sum(value < estimate for value in values)
                <= (quantile + 0.001) * count + 1
            )
            assert (
                sum(value <= estimate for value in values)
                >= (quantile - 0.001) * count - 1
            )


def test_approx_distinct_companies_are_within_five_percent(table):
    campaigns, rows = table
    companies = defaultdict(list)
    for row in rows:
        if None not in (row["company"], row["channel_used"], row["campaign_date"]):
            for period in ("all", f"{row['campaign_date']:%Y-%m}"):
                companies[row["channel_used"], period].append(row["company"])
    for channel, period, count, estimate in sketches.approx_distinct_companies(
        campaigns
    ).collect():
        names = companies.pop((channel, period))
        assert count == len(names) and abs(estimate - len(set(names))) <= 0.05 * len(
            set(names)
        )
    assert not companies


def test_frequent_companies_finds_all_heavy_hitters(table):
    campaigns, rows = table
    counts = Counter(row["company"] for row in rows if row["company"] is not None)
    heavy_hitters = dict(sketches.frequent_companies(campaigns).collect())
    assert {
        name for name, count in counts.items() if count >= 0.01 * counts.total()
    } <= heavy_hitters.keys()
    assert all(
        counts[name] >= 0.005 * counts.total() and heavy_hitters[name] == counts[name]
        for name in heavy_hitters
    )


def test_frequent_companies_handles_long_tail_exceeding_sketch_size(spark):
    bucket = F.col("id") % 1000
    repeated_name = (
        F.when(bucket < 333, "")
        .when(bucket < 343, "one percent")
        .when(bucket < 347, "rare")
    )
    campaigns = spark.range(1_000_000, numPartitions=6).withColumn(
        "company", repeated_name.otherwise(F.expr("string(id)"))
    )
    heavy_hitters = dict(sketches.frequent_companies(campaigns).collect())
    assert heavy_hitters == pytest.approx(
        {"": 333_000, "one percent": 10_000}, abs=1001
    )


def test_sample_is_uniform_and_independent_of_row_order(spark, medium_data):
    campaigns = read_table(spark, medium_data, "campaigns")
    rows = plain_python.read_table_rows(medium_data, "campaigns")
    sample = distribution.roi_cost_sample(campaigns).collect()
    assert_same_rows(
        distribution.roi_cost_sample(campaigns.orderBy("roi").repartition(3)), sample
    )
    sampled_ids = {row.campaign_id for row in sample}
    midpoint = len(rows) // 2
    for column in ("campaign_id", "roi"):
        rows.sort(key=lambda row, column=column: row[column])
        for subset in (rows[:midpoint], rows[midpoint:]):
            sampled_count = sum(row["campaign_id"] in sampled_ids for row in subset)
            assert (
                abs(sampled_count - 0.05 * len(subset))
                <= 5 * (0.0475 * len(subset)) ** 0.5
            )


def test_correlation_is_null_when_column_is_constant_across_complete_pairs(table):
    roi = F.when(F.col("clicks").isNull(), F.col("roi")).otherwise(
        F.lit(Decimal("0.1"))
    )
    campaigns = table[0].withColumn("roi", roi)
    pairs = correlation.correlation_pairs(campaigns).first()
    assert pairs.corr_clicks_roi is None and pairs.corr_cost_roi is not None
    matrix = {
        (a, b): value
        for a, b, value in correlation.correlation_matrix(campaigns).collect()
    }
    assert (matrix["roi", "clicks"], matrix["ctr", "roi"], matrix["roi", "roi"]) == (
        None,
        None,
        1.0,
    )
