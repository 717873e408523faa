"""Tests for the models: agreement with dense linear algebra, holdout accuracy and invariants."""

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.models import budget, clustering, effects, forecast, prediction, regression
from adtally.sources.tables import read_table
from tests import plain_python
from tests.support import assert_same_rows, campaign, make_dataframe, tuples


def to_matrix(rows, columns):
    return np.array([[float(row[name]) for name in columns] for row in rows])


def read_complete_campaigns(data_dir, columns):
    return [
        row
        for row in plain_python.read_table_rows(data_dir, "campaigns")
        if all(row[name] is not None for name in columns)
    ]


@pytest.mark.parametrize(
    ("data", "max_direct_channels"),
    [("small_data", 500), ("awkward_data", 500), ("awkward_data", 0)],
)
def test_effects_match_dense_ridge_regression(
    spark, request, data, max_direct_channels
):
    data_dir = request.getfixturevalue(data)
    factors = ["company", "channel_used"]
    rows = read_complete_campaigns(data_dir, factors)
    label_counts = Counter((factor, row[factor]) for row in rows for factor in factors)
    design = np.array(
        [[row[factor] == label for factor, label in label_counts] for row in rows],
        dtype=float,
    )
    roi = to_matrix(rows, ["roi"])[:, 0]
    coefficients = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(label_counts)),
        design.T @ (roi - roi.mean()),
    )
    assert_same_rows(
        effects.adjusted_roi_effects(
            read_table(spark, data_dir, "campaigns"),
            max_direct_channels=max_direct_channels,
        ),
        [
            (*label, count, roi.mean() + effect)
            for (label, count), effect in zip(
                label_counts.items(), coefficients, strict=True
            )
        ],
    )


def test_regression_matches_least_squares(spark, small_data):
    rows = read_complete_campaigns(small_data, regression.FEATURES)
    design = np.c_[np.ones(len(rows)), to_matrix(rows, regression.FEATURES)]
    roi = to_matrix(rows, ["roi"])[:, 0]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, roi)
    fitted = regression.roi_regression(
        read_table(spark, small_data, "campaigns")
    ).collect()
    assert [row.term for row in fitted] == ["intercept", *regression.FEATURES]
    assert [row.coefficient for row in fitted] == pytest.approx(coefficients, rel=1e-8)
    assert_same_rows(
        {row[2:] for row in fitted}, [(len(rows), 1 - rss / len(rows) / roi.var())]
    )


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.withColumn("conversion_rate", F.lit(Decimal("0.1"))),
        lambda df: df.withColumn(
            "impressions", 3 * F.col("clicks") - F.col("engagement_score") + 1
        ),
        lambda df: df.limit(5),
    ],
    ids=["constant", "collinear", "too few"],
)
def test_rank_deficient_regression_returns_nulls(spark, small_data, spoil):
    fitted_df = regression.roi_regression(
        spoil(read_table(spark, small_data, "campaigns")).repartition(7)
    )
    assert tuples(fitted_df.select("coefficient", "r_squared")) == [(None, None)] * 6


def test_regression_on_constant_roi_has_null_r_squared(spark, small_data):
    fitted_df = regression.roi_regression(
        read_table(spark, small_data, "campaigns").withColumn("roi", F.lit(2))
    )
    assert tuples(fitted_df.select("coefficient", "r_squared")) == [
        (2.0, None),
        *[(0.0, None)] * 5,
    ]


def split_roi_train_test(data_dir):
    rows = plain_python.read_table_rows(data_dir, "campaigns")
    training_roi = np.array(
        [float(row["roi"]) for row in rows if row["campaign_id"] % 5]
    )
    return training_roi, sorted(
        row["campaign_id"] for row in rows if row["campaign_id"] % 5 == 0
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_roi_prediction_beats_mean_baseline_on_holdout(spark, request, data):
    data_dir = request.getfixturevalue(data)
    training_roi, holdout_ids = split_roi_train_test(data_dir)
    scored = prediction.predict_roi(read_table(spark, data_dir, "campaigns")).collect()
    actual, predicted = to_matrix(scored, ["roi", "predicted_roi"]).T
    assert sorted(row.campaign_id for row in scored) == holdout_ids
    assert np.linalg.norm(actual - predicted) <= 0.8 * np.linalg.norm(
        actual - training_roi.mean()
    )


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_classifier_meets_auc_and_brier_score_targets_on_holdout(spark, request, data):
    data_dir = request.getfixturevalue(data)
    training_roi, holdout_ids = split_roi_train_test(data_dir)
    scored = prediction.classify_high_roi(
        read_table(spark, data_dir, "campaigns")
    ).collect()
    actual, probability = to_matrix(scored, ["is_high_roi", "probability"]).T
    assert sorted(row.campaign_id for row in scored) == holdout_ids
    assert np.mean(probability[actual == 1, None] > probability[actual == 0]) >= 0.8
    assert np.mean((actual - probability) ** 2) < np.mean(
        (actual - np.mean(training_roi >= 5)) ** 2
    )


@pytest.mark.parametrize(
    ("model", "unknown"),
    [
        (prediction.predict_roi, []),
        (
            prediction.classify_high_roi,
            ["clicks", "impressions", "conversion_rate", "engagement_score"],
        ),
    ],
)
def test_models_have_no_data_leakage(spark, awkward_data, model, unknown):
    campaigns_df = read_table(spark, awkward_data, "campaigns")
    perturbed_roi = F.when(F.col("campaign_id") % 5 == 0, -F.col("roi")).otherwise(
        F.col("roi")
    )
    perturbed_df = campaigns_df.withColumns(
        {"roi": perturbed_roi, **dict.fromkeys(unknown, F.lit(1))}
    )
    scores, perturbed_scores = (
        [(row[0], row[2]) for row in model(df).collect()]
        for df in (campaigns_df, perturbed_df)
    )
    assert np.isfinite(scores).all()
    assert_same_rows(scores, perturbed_scores)


@pytest.mark.parametrize(
    ("training_roi", "roi", "chance"),
    [([], 0.0, 0.5), ([2], 2.0, 0.0), ([7, 7], 7.0, 1.0)],
)
def test_models_handle_empty_or_minimal_training_data(spark, training_roi, roi, chance):
    holdout_row = {"campaign_id": 5, "acquisition_cost": 0, "roi": 1}
    training_rows = [
        campaign(key, roi=value) for key, value in enumerate(training_roi, 1)
    ]
    campaigns_df = make_dataframe(spark, "campaigns", [holdout_row, *training_rows])
    assert prediction.predict_roi(campaigns_df).first().predicted_roi == pytest.approx(
        roi
    )
    assert prediction.classify_high_roi(
        campaigns_df
    ).first().probability == pytest.approx(chance)


@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_clustering_converges_to_compact_clusters(spark, request, data):
    data_dir = request.getfixturevalue(data)
    clusters = dict(
        clustering.campaign_clusters(read_table(spark, data_dir, "campaigns")).collect()
    )
    rows = read_complete_campaigns(data_dir, clustering.PROFILE_COLUMNS)
    labels = np.array([clusters.pop(row["campaign_id"]) for row in rows])
    assert set(labels) == set(range(5)) and set(clusters.values()) == {None}

    points = to_matrix(rows, clustering.PROFILE_COLUMNS)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.stack(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == labels) >= 0.95
    assert distances[labels, np.arange(len(labels))].sum() <= 0.65 * (points**2).sum()


@pytest.mark.parametrize("others", [[], ["9"], ["2.0001", "2.0002", "50", "9000"]])
def test_up_to_five_distinct_points_get_separate_clusters(spark, others):
    campaigns_df = make_dataframe(
        spark,
        "campaigns",
        [campaign(key, roi=roi) for key, roi in enumerate(["2"] * 500 + others)],
    )
    clustered_df = clustering.campaign_clusters(campaigns_df).join(
        campaigns_df, "campaign_id"
    )
    assignments_df = clustered_df.select("roi", "cluster_id").distinct()
    assert sorted(row.cluster_id for row in assignments_df.collect()) == list(
        range(1 + len(others))
    )


def make_monthly_clicks_df(spark, clicks_by_channel):
    rows = [
        campaign(
            1,
            channel_used=channel,
            clicks=clicks,
            campaign_date=date(2020 + month // 12, month % 12 + 1, 9),
        )
        for channel, series in clicks_by_channel.items()
        for month, clicks in series.items()
    ]
    return make_dataframe(spark, "campaigns", rows)


def test_forecast_recovers_trend_and_seasonality_with_missing_month(spark):
    series = {
        month: round(1e7 * 1.02**month * (1 + month % 12))
        for month in range(36)
        if month != 10
    }
    forecasts = (
        forecast.monthly_clicks_forecast(make_monthly_clicks_df(spark, {"Web": series}))
        .orderBy("campaign_month")
        .collect()
    )
    actual = {row.campaign_month: row.actual_clicks for row in forecasts}
    assert actual == {
        "2022-10": series[33],
        "2022-11": series[34],
        "2022-12": series[35],
    }
    assert [row.forecast_clicks for row in forecasts] == pytest.approx(
        [row.actual_clicks for row in forecasts]
    )


def test_forecast_handles_short_negative_and_null_series(spark):
    assert forecast.monthly_clicks_forecast(
        make_monthly_clicks_df(spark, {"Web": {0: 5, 2: 5}})
    ).isEmpty()
    forecasts_df = forecast.monthly_clicks_forecast(
        make_monthly_clicks_df(
            spark, {"Old": {0: 8}, "Minus": {0: -1}, "New": {3: None}}
        )
    )
    assert_same_rows(
        forecasts_df.drop("campaign_month"),
        [("Old", 0, 8.0), ("Minus", 0, 0.0), ("New", 0, 0.0)] * 3,
    )


def test_forecast_beats_mean_baseline_without_holdout_leakage(spark, medium_data):
    campaigns_df = read_table(spark, medium_data, "campaigns")
    forecasts = forecast.monthly_clicks_forecast(campaigns_df).collect()
    holdout_start = date.fromisoformat(
        min(row.campaign_month for row in forecasts) + "-01"
    )
    training_rows = [
        row
        for row in read_complete_campaigns(
            medium_data, ["channel_used", "campaign_date"]
        )
        if row["campaign_date"] < holdout_start
    ]
    training_start = min(row["campaign_date"] for row in training_rows)
    clicks = Counter()
    for row in training_rows:
        clicks[row["channel_used"]] += row["clicks"] or 0
    num_months = (
        12 * (holdout_start.year - training_start.year)
        + holdout_start.month
        - training_start.month
    )
    error = sum(abs(row.actual_clicks - row.forecast_clicks) for row in forecasts)
    assert error <= 0.75 * sum(
        abs(row.actual_clicks - clicks[row.channel_used] / num_months)
        for row in forecasts
    )

    masked_df = campaigns_df.withColumn(
        "clicks", F.when(F.col("campaign_date") < holdout_start, F.col("clicks"))
    )
    assert_same_rows(
        forecast.monthly_clicks_forecast(masked_df).drop("actual_clicks"),
        [(*row[:2], row[3]) for row in forecasts],
    )


def test_budget_is_reallocated_from_lowest_to_highest_roi(spark):
    line_items = [("Best", 1000, 9), ("Middle", 1000, 3), ("Worst", 1500, 1)]
    rows = [
        campaign(1, channel_used=channel, acquisition_cost=cost, roi=roi)
        for channel, cost, roi in line_items
    ]
    rows += [campaign(2, company="Solo"), campaign(3, company=None)]
    plan_df = budget.budget_reallocation(make_dataframe(spark, "campaigns", rows))
    assert tuples(
        plan_df.orderBy("channel_used").select(
            "channel_used", "recommended_budget", "action"
        )
    ) == [
        ("Best", 1200, "increase"),
        ("Middle", 1100, "increase"),
        ("Web", 1000, "keep"),
        ("Worst", 1200, "decrease"),
    ]


def test_budget_with_null_channel_or_type_is_unchanged(spark):
    rows = [
        campaign(1, channel_used="Best", roi=9),
        campaign(2, channel_used="Worst", roi=1),
    ]
    rows += [
        campaign(3, channel_used=None, acquisition_cost=70, roi=99),
        campaign(4, campaign_type=None, roi=-9),
    ]
    plan_df = budget.budget_reallocation(make_dataframe(spark, "campaigns", rows))
    assert_same_rows(
        plan_df.select("channel_used", "current_budget", "recommended_budget"),
        [
            ("Best", 1000, 1200),
            ("Worst", 1000, 800),
            (None, 70, 70),
            ("Web", 1000, 1000),
        ],
    )


def test_single_outlier_campaign_does_not_outweigh_market_prior(spark):
    market_rows = [
        campaign(1, company="Others", channel_used=channel, roi=roi)
        for channel, roi in [("Good", 5), ("Poor", 1)] * 100
    ]
    company_rows = [
        campaign(2, channel_used="Poor", roi=8),
        campaign(3, channel_used="Good", roi=5),
    ]
    plan_df = budget.budget_reallocation(
        make_dataframe(spark, "campaigns", market_rows + company_rows)
    ).filter("company = 'Acme'")
    assert dict(plan_df.select("channel_used", "action").collect()) == {
        "Good": "increase",
        "Poor": "decrease",
    }


def test_budget_plans_preserve_total_and_are_optimal_within_limits(
    spark, awkward_data, either_join
):
    plans = defaultdict(list)
    for row in budget.budget_reallocation(
        read_table(spark, awkward_data, "campaigns")
    ).collect():
        limit = (
            0
            if None in (row.channel_used, row.campaign_type)
            else row.current_budget * 20 // 1 / 100
        )
        plans[row.company].append((row.budget_change, limit, row.expected_roi))
    assert plans
    for line_items in plans.values():
        assert sum(change for change, _, _ in line_items) == 0
        assert all(abs(change) <= limit for change, limit, _ in line_items)
        max_roi_below_cap = max(
            roi for change, limit, roi in line_items if change < limit
        )
        assert max_roi_below_cap <= min(
            roi for change, limit, roi in line_items if change > -limit
        )


def test_budget_increases_go_to_higher_roi_in_backtest(spark, medium_data):
    campaigns_df = read_table(spark, medium_data, "campaigns")
    join_keys = ["company", "channel_used", "campaign_type"]
    plan_df = budget.budget_reallocation(
        campaigns_df.filter("campaign_date < '2024-01-01'")
    )
    holdout_df = campaigns_df.filter("campaign_date >= '2024-01-01'").join(
        plan_df, join_keys
    )
    roi_by_action = dict(holdout_df.groupBy("action").agg(F.avg("roi")).collect())
    assert roi_by_action["increase"] > roi_by_action["decrease"] + 1
