"""Models fitted to the campaign table."""

from pyspark.sql import DataFrame, SparkSession

from adtally.models import budget, clustering, effects, forecast, prediction, regression
from adtally.sources.tables import read_table


def adjusted_roi_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate channel and company effects on ROI, each adjusted for the other."""
    return effects.adjusted_roi_effects(read_table(spark, data_dir, "campaigns"))


def roi_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of ROI on cost, clicks, impressions, conversion rate and engagement."""
    return regression.roi_regression(read_table(spark, data_dir, "campaigns"))


def roi_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an ROI model on campaign attributes and performance metrics, and score the 20% holdout set."""
    return prediction.predict_roi(read_table(spark, data_dir, "campaigns"))


def high_roi_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout campaign's probability of reaching an ROI of 5, using pre-launch features."""
    return prediction.classify_high_roi(read_table(spark, data_dir, "campaigns"))


def campaign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns into five clusters by performance."""
    return clustering.campaign_clusters(read_table(spark, data_dir, "campaigns"))


def monthly_clicks_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each channel's clicks for the last three months, training on the earlier months."""
    return forecast.monthly_clicks_forecast(read_table(spark, data_dir, "campaigns"))


def budget_reallocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend how each advertiser should reallocate its budget across channels and campaign types."""
    return budget.budget_reallocation(read_table(spark, data_dir, "campaigns"))
