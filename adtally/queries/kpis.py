"""Headline KPIs and their breakdowns by dimension."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import breakdowns, features
from adtally.queries import sql_parts as sql
from adtally.sources.scratch import new_scratch_path
from adtally.sources.tables import read_table
from adtally.sources.warehouse import Warehouse


def _breakdown_sql(
    dimension: str, *metrics: str, order: str = "avg_roi DESC NULLS LAST"
) -> str:
    return f"SELECT {dimension}, {', '.join(metrics)} FROM campaigns GROUP BY 1 ORDER BY {order}, 1 NULLS FIRST"


def campaign_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each campaign's click-through rate, duration in days, month and cost bucket."""
    return features.campaign_features(read_table(spark, data_dir, "campaigns"))


CAMPAIGN_FEATURES_SQL = f"""
SELECT campaign_id, company, clicks, impressions,
       {sql.ratio("100 * CAST(clicks AS BIGINT)", "CAST(impressions AS BIGINT)")} AS ctr, {sql.CTR} AS ctr_unrounded,
       duration, {sql.DURATION_DAYS} AS duration_days, {sql.MONTH} AS campaign_month, {sql.COST_BUCKET} AS cost_bucket
FROM campaigns
"""


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six headline KPIs."""
    return breakdowns.kpi_overall(read_table(spark, data_dir, "campaigns"))


KPI_OVERALL_SQL = f"""
SELECT {sql.TOTAL_CLICKS}, {sql.TOTAL_IMPRESSIONS}, {sql.AVG_ROI}, {sql.TOTAL_COST},
       {sql.AVG_CONVERSION}, {sql.OVERALL_CTR}
FROM campaigns
"""


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total clicks, impressions and spend, and the unrounded mean ROI."""
    return breakdowns.kpi_totals(read_table(spark, data_dir, "campaigns"))


KPI_TOTALS_SQL = f"""
SELECT {sql.TOTAL_CLICKS}, {sql.TOTAL_IMPRESSIONS}, avg(roi) AS mean_roi, {sql.TOTAL_COST} FROM campaigns
"""


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by clicks, impressions, ROI, conversion rate and spend."""
    return breakdowns.channel_performance(read_table(spark, data_dir, "campaigns"))


CHANNEL_PERFORMANCE_SQL = _breakdown_sql(
    "channel_used",
    sql.TOTAL_CLICKS,
    sql.TOTAL_IMPRESSIONS,
    sql.AVG_ROI,
    sql.AVG_CONVERSION,
    sql.TOTAL_COST,
)


def campaign_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign types by ROI, clicks and number of campaigns."""
    return breakdowns.campaign_type_performance(
        read_table(spark, data_dir, "campaigns")
    )


CAMPAIGN_TYPE_PERFORMANCE_SQL = _breakdown_sql(
    "campaign_type", sql.AVG_ROI, sql.TOTAL_CLICKS, sql.NUM_CAMPAIGNS
)


def roi_by_cost_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost buckets by number of campaigns and mean ROI."""
    return breakdowns.roi_by_cost_bucket(read_table(spark, data_dir, "campaigns"))


ROI_BY_COST_BUCKET_SQL = _breakdown_sql(
    f"{sql.COST_BUCKET} AS cost_bucket", sql.NUM_CAMPAIGNS, sql.AVG_ROI
)


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer segments by ROI, conversion rate and clicks."""
    return breakdowns.segment_performance(read_table(spark, data_dir, "campaigns"))


SEGMENT_PERFORMANCE_SQL = _breakdown_sql(
    "customer_segment", sql.AVG_ROI, sql.AVG_CONVERSION, sql.TOTAL_CLICKS
)


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare locations by ROI and spend."""
    return breakdowns.location_performance(read_table(spark, data_dir, "campaigns"))


LOCATION_PERFORMANCE_SQL = _breakdown_sql("location", sql.AVG_ROI, sql.TOTAL_COST)


def audience_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare target audiences by number of campaigns, ROI, conversion rate and clicks."""
    return breakdowns.audience_performance(read_table(spark, data_dir, "campaigns"))


AUDIENCE_PERFORMANCE_SQL = _breakdown_sql(
    "target_audience",
    sql.NUM_CAMPAIGNS,
    sql.AVG_ROI,
    sql.AVG_CONVERSION,
    sql.TOTAL_CLICKS,
)


def language_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare languages by number of campaigns, ROI and impressions."""
    return breakdowns.language_performance(read_table(spark, data_dir, "campaigns"))


LANGUAGE_PERFORMANCE_SQL = _breakdown_sql(
    "language", sql.NUM_CAMPAIGNS, sql.AVG_ROI, sql.TOTAL_IMPRESSIONS
)


def engagement_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by engagement and ROI."""
    return breakdowns.engagement_by_channel(read_table(spark, data_dir, "campaigns"))


ENGAGEMENT_BY_CHANNEL_SQL = _breakdown_sql(
    "channel_used",
    sql.AVG_ENGAGEMENT,
    sql.AVG_ROI,
    order="avg_engagement_score DESC NULLS LAST",
)


def engagement_by_campaign_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare campaign types by engagement."""
    return breakdowns.engagement_by_campaign_type(
        read_table(spark, data_dir, "campaigns")
    )


ENGAGEMENT_BY_CAMPAIGN_TYPE_SQL = _breakdown_sql(
    "campaign_type", sql.AVG_ENGAGEMENT, order="avg_engagement_score DESC NULLS LAST"
)


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of campaigns and mean ROI for each engagement score."""
    return breakdowns.engagement_distribution(read_table(spark, data_dir, "campaigns"))


ENGAGEMENT_DISTRIBUTION_SQL = _breakdown_sql(
    "engagement_score", sql.NUM_CAMPAIGNS, sql.AVG_ROI, order="1 NULLS FIRST"
)


def campaign_type_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign type's percentage of all campaigns."""
    return breakdowns.campaign_type_share(read_table(spark, data_dir, "campaigns"))


CAMPAIGN_TYPE_SHARE_SQL = _breakdown_sql(
    "campaign_type",
    "count(*) AS campaign_count",
    f"{sql.ratio('100 * count(*)', '(SELECT count(*) FROM campaigns)')} AS pct_share",
    order="campaign_count DESC",
)


def campaign_type_roi_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaign types by mean ROI."""
    return breakdowns.campaign_type_roi_rank(read_table(spark, data_dir, "campaigns"))


CAMPAIGN_TYPE_ROI_RANK_SQL = f"""
WITH types AS (SELECT campaign_type, {sql.AVG_ROI}, sum(roi) AS total, count(*) AS n FROM campaigns GROUP BY 1)
SELECT campaign_type, avg_roi,
       1 + (SELECT count(*) FROM types AS other WHERE other.total * own.n > own.total * other.n) AS roi_rank
FROM types AS own
"""


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each non-null channel, with an unrounded mean ROI."""
    return breakdowns.channel_summary(read_table(spark, data_dir, "campaigns"))


CHANNEL_SUMMARY_SQL = f"""
SELECT channel_used, {sql.total("clicks")} AS clicks, {sql.total("impressions")} AS impressions, avg(roi) AS roi,
       {sql.money("sum(acquisition_cost)")} AS acquisition_cost
FROM campaigns WHERE channel_used IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def campaign_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each non-null campaign type for a table, a bar chart and a pie chart."""
    return breakdowns.campaign_type_summary(read_table(spark, data_dir, "campaigns"))


CAMPAIGN_TYPE_SUMMARY_SQL = f"""
SELECT campaign_type, avg(roi) AS roi, {sql.total("clicks")} AS clicks, count(*) AS campaign_count,
       CAST({sql.ratio("100 * count(*)", "(SELECT count(campaign_type) FROM campaigns)", 1)} AS DECIMAL(4, 1)) AS pct
FROM campaigns WHERE campaign_type IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def best_channel_per_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best channel by mean ROI for each target audience and customer segment."""
    return breakdowns.best_channel_per_audience(
        read_table(spark, data_dir, "campaigns")
    )


BEST_CHANNEL_PER_AUDIENCE_SQL = f"""
WITH used AS (
    SELECT * FROM campaigns
    WHERE target_audience IS NOT NULL AND customer_segment IS NOT NULL AND channel_used IS NOT NULL
), qualified AS (
    SELECT target_audience, customer_segment, channel_used, {sql.NUM_CAMPAIGNS}, {sql.AVG_ROI}, sum(roi) AS total
    FROM used GROUP BY 1, 2, 3 HAVING count(*) >= 10
), overall AS (
    SELECT target_audience, customer_segment, {sql.mean("roi")} AS all_channels_avg_roi FROM used GROUP BY 1, 2
)
SELECT own.* EXCLUDE (total), all_channels_avg_roi
FROM qualified AS own JOIN overall USING (target_audience, customer_segment)
WHERE NOT EXISTS (
    SELECT 1 FROM qualified AS other
    WHERE other.target_audience = own.target_audience AND other.customer_segment = own.customer_segment
      AND other.total * own.num_campaigns > own.total * other.num_campaigns
)
"""


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the KPIs for every combination of the dashboard's four filters."""
    cube = breakdowns.dashboard_cube(read_table(spark, data_dir, "campaigns"))
    return Warehouse(spark, new_scratch_path(spark, "dashboard")).replace(
        "dashboard_cube", cube
    )


DASHBOARD_CUBE_SQL = f"""
SELECT CAST(grouping(channel_used, campaign_type, customer_segment, campaign_month) AS INTEGER) AS rolled_up,
       channel_used, campaign_type, customer_segment, campaign_month, {sql.NUM_CAMPAIGNS}, {sql.TOTAL_CLICKS},
       {sql.TOTAL_IMPRESSIONS}, {sql.TOTAL_COST}, {sql.AVG_ROI}, {sql.OVERALL_CTR}
FROM (SELECT *, {sql.MONTH} AS campaign_month FROM campaigns)
GROUP BY CUBE (channel_used, campaign_type, customer_segment, campaign_month)
HAVING count(*) > 0
"""
