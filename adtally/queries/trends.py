"""Monthly and daily KPI trend queries."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import advertisers, trends
from adtally.queries import sql_parts as sql
from adtally.sources.tables import read_table


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total clicks, mean ROI and campaign count per month."""
    return trends.monthly_trend(read_table(spark, data_dir, "campaigns"))


MONTHLY_TREND_SQL = f"""
SELECT {sql.MONTH} AS campaign_month, {sql.total("clicks")} AS monthly_clicks, {sql.mean("roi")} AS monthly_avg_roi,
       {sql.NUM_CAMPAIGNS}
FROM campaigns GROUP BY 1 ORDER BY 1 NULLS FIRST
"""


def monthly_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total clicks per calendar month for a line chart."""
    return trends.monthly_clicks(read_table(spark, data_dir, "campaigns"))


MONTHLY_CLICKS_SQL = f"""
SELECT {sql.MONTH} AS campaign_month, {sql.total("clicks")} AS clicks
FROM campaigns WHERE campaign_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def monthly_running_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of monthly clicks."""
    return trends.monthly_running_clicks(read_table(spark, data_dir, "campaigns"))


MONTHLY_RUNNING_CLICKS_SQL = f"""
WITH months AS ({MONTHLY_TREND_SQL})
SELECT campaign_month, monthly_clicks,
       (SELECT {sql.total("monthly_clicks")} FROM months AS earlier
        WHERE coalesce(earlier.campaign_month, '') <= coalesce(own.campaign_month, '')) AS running_total_clicks,
       monthly_avg_roi
FROM months AS own ORDER BY 1 NULLS FIRST
"""


def monthly_roi_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month percentage change in mean ROI."""
    return trends.monthly_roi_change(read_table(spark, data_dir, "campaigns"))


MONTHLY_ROI_CHANGE_SQL = f"""
WITH months AS (SELECT *, coalesce(campaign_month, '') AS sort_key FROM ({MONTHLY_TREND_SQL}))
SELECT own.campaign_month, own.monthly_avg_roi AS avg_roi, earlier.monthly_avg_roi AS prev_month_roi,
       {sql.ratio("100 * (avg_roi - prev_month_roi)", "prev_month_roi")} AS mom_pct_change
FROM months AS own ASOF LEFT JOIN months AS earlier ON own.sort_key > earlier.sort_key
ORDER BY 1 NULLS FIRST
"""


def conversion_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly conversion rate and engagement per channel, with prior-year values for comparison."""
    return trends.conversion_engagement_trend(read_table(spark, data_dir, "campaigns"))


CONVERSION_ENGAGEMENT_TREND_SQL = f"""
WITH months AS (
    SELECT channel_used, date_trunc('month', campaign_date) AS first_day,
           {sql.NUM_CAMPAIGNS}, {sql.AVG_CONVERSION}, {sql.AVG_ENGAGEMENT}
    FROM campaigns WHERE channel_used IS NOT NULL AND campaign_date IS NOT NULL GROUP BY 1, 2
), axis AS (
    SELECT channel_used,
           unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM months)) AS first_day
    FROM (SELECT DISTINCT channel_used FROM months)
)
SELECT axis.channel_used, strftime(axis.first_day, '%Y-%m') AS campaign_month,
       coalesce(own.num_campaigns, 0) AS num_campaigns, own.avg_conversion_rate_pct, own.avg_engagement_score,
       earlier.avg_conversion_rate_pct AS prior_year_conversion_pct,
       earlier.avg_engagement_score AS prior_year_engagement
FROM axis
LEFT JOIN months AS own ON own.channel_used = axis.channel_used AND own.first_day = axis.first_day
LEFT JOIN months AS earlier
       ON earlier.channel_used = axis.channel_used AND earlier.first_day = axis.first_day - INTERVAL 1 YEAR
"""


def daily_active_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per channel by prorating each campaign's cost over its duration."""
    return trends.daily_active_spend(read_table(spark, data_dir, "campaigns"))


DAILY_ACTIVE_SPEND_SQL = f"""
SELECT channel_used, campaign_date + CAST(elapsed AS INTEGER) AS run_date, count(*) AS active_campaigns,
       fsum(acquisition_cost / length) AS daily_spend
FROM (
    SELECT *, unnest(range(length)) AS elapsed
    FROM (SELECT channel_used, campaign_date, acquisition_cost, {sql.DURATION_DAYS} AS length FROM campaigns)
    WHERE campaign_date IS NOT NULL AND length BETWEEN 1 AND 3660
)
GROUP BY 1, 2
"""


def company_rolling_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day KPIs per advertiser."""
    return advertisers.company_rolling_kpis(read_table(spark, data_dir, "campaigns"))


COMPANY_ROLLING_KPIS_SQL = f"""
WITH daily AS (
    SELECT company, campaign_date, count(*) AS n, sum(clicks) AS clicks, sum(acquisition_cost) AS cost, sum(roi) AS roi
    FROM campaigns GROUP BY 1, 2
)
SELECT own.company, own.campaign_date, {sql.total("past.n")} AS campaigns_30d, {sql.total("past.clicks")} AS clicks_30d,
       {sql.money("sum(past.cost)")} AS cost_30d, {sql.ratio("sum(past.roi)", "sum(past.n)")} AS avg_roi_30d
FROM daily AS own
JOIN daily AS past ON past.company = own.company AND own.campaign_date - past.campaign_date BETWEEN 0 AND 29
GROUP BY 1, 2
"""
