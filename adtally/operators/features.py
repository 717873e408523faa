"""Add derived feature columns to the campaign table."""

from pyspark.sql import DataFrame

from adtally.functions import features


def with_ctr(campaigns: DataFrame) -> DataFrame:
    """Append the unrounded click-through rate as ``ctr``."""
    return campaigns.withColumn("ctr", features.ctr_unrounded())


def campaign_features(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's click-through rate, duration in days, month and cost bucket."""
    return campaigns.select(
        "campaign_id",
        "company",
        "clicks",
        "impressions",
        features.ctr().alias("ctr"),
        features.ctr_unrounded().alias("ctr_unrounded"),
        "duration",
        features.duration_days().alias("duration_days"),
        features.month_label().alias("campaign_month"),
        features.cost_bucket().alias("cost_bucket"),
    )
