"""Headline KPIs and their breakdowns by channel, campaign type, audience and other dimensions.

Each report is a single aggregation, with map-side partial aggregation before the shuffle. Sorts and windows operate
on one row per dimension value, never on individual campaigns.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import rounded_percentage, rounded_ratio
from adtally.functions.features import month_number_label
from adtally.functions.measures import (
    TOTAL_EXPRESSIONS,
    avg_conversion_rate_pct,
    avg_engagement_score,
    avg_roi,
    mean_roi_desc_key,
    mean_roi,
    overall_ctr,
)
from adtally.operators.cleaning import all_not_null
from adtally.operators.totals import Campaigns, totals_by
from adtally.schemas import MONEY_TOTAL_TYPE

# The dimensions that the headline KPIs are broken down by.
HEADLINE_LABELS = (
    "channel_used",
    "campaign_type",
    "customer_segment",
    "location",
    "target_audience",
    "language",
)

# The dashboard's filter dimensions, from the most to the least significant bit of ``rolled_up``.
CUBE_FILTERS = ("channel_used", "campaign_type", "customer_segment", "campaign_month")


def breakdown(
    campaigns: Campaigns, dimension: str, *measures: Column | str, best: str = "avg_roi"
) -> DataFrame:
    """Return ``measures`` for each value of ``dimension``, sorted by the ``best`` column descending."""
    return (
        totals_by(campaigns, dimension)
        .select(dimension, *measures)
        .orderBy(F.desc_nulls_last(best), dimension)
    )


def kpi_overall(campaigns: Campaigns) -> DataFrame:
    """Return the six headline KPIs as a single row."""
    return totals_by(campaigns).select(
        "total_clicks",
        "total_impressions",
        avg_roi(),
        "total_acquisition_cost",
        avg_conversion_rate_pct(),
        overall_ctr(),
    )


def kpi_totals(campaigns: Campaigns) -> DataFrame:
    """Return total clicks, impressions and spend, and the unrounded mean ROI, as a single row."""
    return totals_by(campaigns).select(
        "total_clicks", "total_impressions", mean_roi(), "total_acquisition_cost"
    )


def headline_figures(campaigns: Campaigns) -> DataFrame:
    """Return volume, spend and ROI, overall and by each headline dimension, in long format."""

    def build_report(name: str, label: Column, totals: DataFrame) -> DataFrame:
        total_columns = [
            "num_campaigns",
            "total_clicks",
            "total_impressions",
            "total_acquisition_cost",
        ]
        return totals.select(
            F.lit(name).alias("report"), label.alias("label"), *total_columns, avg_roi()
        )

    overall = build_report("overall", F.lit(None).cast("string"), totals_by(campaigns))
    by_dimension = [
        build_report(name, F.col(name), totals_by(campaigns, name))
        for name in HEADLINE_LABELS
    ]
    return reduce(DataFrame.union, by_dimension, overall)


def channel_performance(campaigns: Campaigns) -> DataFrame:
    """Return clicks, impressions, ROI, conversion rate and spend by channel."""
    measures = [
        "total_clicks",
        "total_impressions",
        avg_roi(),
        avg_conversion_rate_pct(),
        "total_acquisition_cost",
    ]
    return breakdown(campaigns, "channel_used", *measures)


def campaign_type_performance(campaigns: Campaigns) -> DataFrame:
    """Return ROI, clicks and campaign count by campaign type."""
    return breakdown(
        campaigns, "campaign_type", avg_roi(), "total_clicks", "num_campaigns"
    )


def roi_by_cost_bucket(campaigns: Campaigns) -> DataFrame:
    """Return campaign count and ROI for each non-empty cost bucket."""
    return breakdown(campaigns, "cost_bucket", "num_campaigns", avg_roi())


def segment_performance(campaigns: Campaigns) -> DataFrame:
    """Return ROI, conversion rate and clicks by customer segment."""
    return breakdown(
        campaigns,
        "customer_segment",
        avg_roi(),
        avg_conversion_rate_pct(),
        "total_clicks",
    )


def location_performance(campaigns: Campaigns) -> DataFrame:
    """Return ROI and spend by location."""
    return breakdown(campaigns, "location", avg_roi(), "total_acquisition_cost")


def audience_performance(campaigns: Campaigns) -> DataFrame:
    """Return campaign count, ROI, conversion rate and clicks by target audience."""
    measures = ["num_campaigns", avg_roi(), avg_conversion_rate_pct(), "total_clicks"]
    return breakdown(campaigns, "target_audience", *measures)


def language_performance(campaigns: Campaigns) -> DataFrame:
    """Return campaign count, ROI and impressions by language."""
    return breakdown(
        campaigns, "language", "num_campaigns", avg_roi(), "total_impressions"
    )


def engagement_by_channel(campaigns: Campaigns) -> DataFrame:
    """Return mean engagement score and ROI by channel, sorted by engagement descending."""
    return breakdown(
        campaigns,
        "channel_used",
        avg_engagement_score(),
        avg_roi(),
        best="avg_engagement_score",
    )


def engagement_by_campaign_type(campaigns: Campaigns) -> DataFrame:
    """Return mean engagement score by campaign type, sorted descending."""
    return breakdown(
        campaigns, "campaign_type", avg_engagement_score(), best="avg_engagement_score"
    )


def engagement_distribution(campaigns: Campaigns) -> DataFrame:
    """Return campaign count and ROI for each distinct engagement score."""
    totals = totals_by(campaigns, "engagement_score")
    return totals.select("engagement_score", "num_campaigns", avg_roi()).orderBy(
        "engagement_score"
    )


def _campaign_share_pct(decimal_places: int) -> Column:
    return rounded_percentage(
        F.col("num_campaigns"),
        F.sum("num_campaigns").over(Window.partitionBy()),
        decimal_places,
    )


def campaign_type_share(campaigns: Campaigns) -> DataFrame:
    """Return each campaign type's percentage of all campaigns, sorted descending."""
    shares = totals_by(campaigns, "campaign_type").select(
        "campaign_type",
        F.col("num_campaigns").alias("campaign_count"),
        _campaign_share_pct(2).alias("pct_share"),
    )
    return shares.orderBy(F.desc("campaign_count"), "campaign_type")


def campaign_type_roi_rank(campaigns: Campaigns) -> DataFrame:
    """Rank campaign types by exact mean ROI. Types with the same rounded mean may rank differently."""
    rank = F.rank().over(Window.orderBy(mean_roi_desc_key())).cast("bigint")
    return totals_by(campaigns, "campaign_type").select(
        "campaign_type", avg_roi(), rank.alias("roi_rank")
    )


def channel_summary(campaigns: Campaigns) -> DataFrame:
    """Return totals and unrounded mean ROI for each non-null channel, aliased to the source column names."""
    totals = totals_by(campaigns, "channel_used").filter(
        F.col("channel_used").isNotNull()
    )
    return totals.select(
        "channel_used",
        F.col("total_clicks").alias("clicks"),
        F.col("total_impressions").alias("impressions"),
        mean_roi().alias("roi"),
        F.col("total_acquisition_cost").alias("acquisition_cost"),
    ).orderBy("channel_used")


def campaign_type_summary(campaigns: Campaigns) -> DataFrame:
    """Return unrounded mean ROI, clicks and share for each non-null campaign type, for use in bar and pie charts."""
    totals = totals_by(campaigns, "campaign_type").filter(
        F.col("campaign_type").isNotNull()
    )
    return totals.select(
        "campaign_type",
        mean_roi().alias("roi"),
        F.col("total_clicks").alias("clicks"),
        F.col("num_campaigns").alias("campaign_count"),
        _campaign_share_pct(1).cast("decimal(4,1)").alias("pct"),
    ).orderBy("campaign_type")


def best_channel_per_audience(
    campaigns: DataFrame, min_campaigns: int = 10
) -> DataFrame:
    """Return the top channels by mean ROI per audience and segment, among those with at least ``min_campaigns``."""
    keys = ["target_audience", "customer_segment", "channel_used"]
    window = Window.partitionBy("target_audience", "customer_segment")
    sort_key = F.when(F.col("num_campaigns") >= min_campaigns, mean_roi_desc_key())
    channels = totals_by(campaigns.filter(all_not_null(keys)), *keys).select(
        *keys,
        "num_campaigns",
        avg_roi(),
        rounded_ratio(
            F.sum("total_roi").over(window), F.sum("n_roi").over(window)
        ).alias("all_channels_avg_roi"),
        (sort_key == F.min(sort_key).over(window)).alias("is_best"),
    )
    return channels.filter("is_best").drop("is_best")


def dashboard_cube(campaigns: DataFrame) -> DataFrame:
    """Compute KPIs for all 16 grouping sets of channel, campaign type, segment and month.

    ``rolled_up`` is the grouping id, with a bit set for each rolled-up dimension, from 8 for channel to 1 for month.
    Campaigns are pre-aggregated to the finest grain, so the 16x expansion applies to totals rather than raw rows.
    """
    dimensions = CUBE_FILTERS[:-1]
    base_totals = totals_by(campaigns, *dimensions, "month_number")
    cube = base_totals.cube(*dimensions, "month_number").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in TOTAL_EXPRESSIONS],
    )
    return cube.select(
        "rolled_up",
        *dimensions,
        month_number_label(F.col("month_number")).alias("campaign_month"),
        "num_campaigns",
        "total_clicks",
        "total_impressions",
        F.col("total_acquisition_cost").cast(MONEY_TOTAL_TYPE),
        avg_roi(),
        overall_ctr(),
    )


def dashboard_view(
    cube: DataFrame, by: Sequence[str] = (), **filters: str | None
) -> DataFrame:
    """Return the cube rows matching ``filters``, one per combination of values of the ``by`` dimensions."""
    active_dimensions = {*by, *filters}
    if unknown := active_dimensions - set(CUBE_FILTERS):
        raise ValueError(f"the cube has no filter {sorted(unknown)}")
    grouping_id = sum(
        1 << bit
        for bit, name in enumerate(reversed(CUBE_FILTERS))
        if name not in active_dimensions
    )
    filtered = cube.filter(F.col("rolled_up") == grouping_id)
    for name, value in filters.items():
        filtered = filtered.filter(F.col(name).eqNullSafe(value))
    return filtered.drop("rolled_up", *(set(CUBE_FILTERS) - set(by)))
