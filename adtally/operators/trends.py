"""Time series reports. Campaigns are aggregated by month or day first, so the date range bounds every window's size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero, rounded_percentage
from adtally.functions.features import duration_days, month_number_label
from adtally.functions.measures import (
    TOTAL_EXPRESSIONS,
    avg_conversion_rate_pct,
    avg_engagement_score,
    avg_roi,
    mean_roi,
)
from adtally.operators.cleaning import all_not_null
from adtally.operators.totals import Campaigns, totals_by

# Durations longer than about ten years are treated as data entry errors.
MAX_RUN_DAYS = 3660


def _month_label() -> Column:
    return month_number_label(F.col("month_number")).alias("campaign_month")


def monthly_trend(campaigns: Campaigns) -> DataFrame:
    """Return clicks, ROI and campaign count for each month with campaigns.

    Undated campaigns are grouped under a null month, which sorts first.
    """
    monthly = totals_by(campaigns, "month_number").select(
        _month_label(),
        F.col("total_clicks").alias("monthly_clicks"),
        avg_roi().alias("monthly_avg_roi"),
        "num_campaigns",
    )
    return monthly.orderBy("campaign_month")


def monthly_clicks(campaigns: Campaigns) -> DataFrame:
    """Return clicks per calendar month for a line chart. Undated campaigns cannot be plotted and are excluded."""
    dated = monthly_trend(campaigns).filter(F.col("campaign_month").isNotNull())
    return dated.select("campaign_month", F.col("monthly_clicks").alias("clicks"))


def monthly_running_clicks(campaigns: Campaigns) -> DataFrame:
    """Return monthly clicks and ROI with a running total of clicks."""
    cumulative_window = Window.orderBy("month_number").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    monthly = totals_by(campaigns, "month_number").select(
        _month_label(),
        F.col("total_clicks").alias("monthly_clicks"),
        F.sum("total_clicks").over(cumulative_window).alias("running_total_clicks"),
        avg_roi().alias("monthly_avg_roi"),
    )
    return monthly.orderBy("campaign_month")


def monthly_roi_change(campaigns: Campaigns) -> DataFrame:
    """Return the month-over-month percentage change in rounded mean ROI, skipping months without campaigns."""
    monthly = totals_by(campaigns, "month_number").select(_month_label(), avg_roi())
    with_previous = monthly.withColumn(
        "prev_month_roi", F.lag("avg_roi").over(Window.orderBy("campaign_month"))
    )
    pct_change = rounded_percentage(
        F.col("avg_roi") - F.col("prev_month_roi"), F.col("prev_month_roi")
    )
    return with_previous.withColumn("mom_pct_change", pct_change).orderBy(
        "campaign_month"
    )


def period_kpis(campaigns: Campaigns) -> DataFrame:
    """Return unrounded KPIs per month, plus an overall row with the period ``all``."""
    kpi_columns = [
        F.col("num_campaigns").alias("n_rows"),
        "total_clicks",
        "total_impressions",
        mean_roi(),
        "total_acquisition_cost",
    ]
    monthly = totals_by(campaigns, "month_number").select(
        _month_label().alias("period"), *kpi_columns
    )
    return monthly.union(totals_by(campaigns).select(F.lit("all"), *kpi_columns))


def monthly_channel_totals(campaigns: DataFrame) -> DataFrame:
    """Return totals per non-null channel for every month in the global range ``first_month`` to ``last_month``.

    Totals are null for months without campaigns. To avoid a calendar join, each observed month is exploded to fill
    the gap after it, and a channel's first month also fills the gap before it.
    """
    valid_campaigns = campaigns.filter(all_not_null(["channel_used", "campaign_date"]))
    observed = totals_by(
        valid_campaigns, "channel_used", "month_number"
    ).withColumnRenamed("month_number", "observed")
    bounds = observed.agg(
        F.struct(F.min("observed").alias("first"), F.max("observed").alias("last"))
    ).scalar()
    channel_window = Window.partitionBy("channel_used").orderBy("observed")
    month_ranges = observed.withColumns(
        {"first_month": bounds["first"], "last_month": bounds["last"]}
    ).withColumns(
        {
            "start": F.when(
                F.row_number().over(channel_window) == 1, F.col("first_month")
            ).otherwise(F.col("observed")),
            "end": F.coalesce(
                F.lead("observed").over(channel_window) - 1, "last_month"
            ),
        }
    )
    monthly = month_ranges.withColumn(
        "month_number", F.explode(F.sequence("start", "end"))
    )
    is_observed = F.col("month_number") == F.col("observed")
    total_columns = [
        F.when(is_observed, F.col(name)).alias(name) for name in TOTAL_EXPRESSIONS
    ]
    return monthly.select(
        "channel_used", "month_number", "first_month", "last_month", *total_columns
    )


def conversion_engagement_trend(campaigns: DataFrame) -> DataFrame:
    """Return gap-filled monthly conversion and engagement per channel, with prior-year values for the same month."""
    monthly = monthly_channel_totals(campaigns).select(
        "channel_used",
        _month_label(),
        coalesce_zero("num_campaigns").alias("num_campaigns"),
        avg_conversion_rate_pct(),
        avg_engagement_score(),
    )
    channel_window = Window.partitionBy("channel_used").orderBy("campaign_month")
    return monthly.withColumns(
        {
            "prior_year_conversion_pct": F.lag("avg_conversion_rate_pct", 12).over(
                channel_window
            ),
            "prior_year_engagement": F.lag("avg_engagement_score", 12).over(
                channel_window
            ),
        }
    )


def daily_active_spend(campaigns: DataFrame) -> DataFrame:
    """Return active campaign count and spend per channel and day, spreading each campaign's cost evenly over its run.

    Instead of being exploded into days, each campaign adds to the channel's daily rate on its first day and subtracts
    from it after its last. A running sum of these deltas gives the daily spend. Rates are decimals, so the deltas
    cancel exactly.
    """
    dated = campaigns.withColumn("days", duration_days()).filter(
        F.col("campaign_date").isNotNull()
    )
    spend_rates = (
        dated.groupBy("channel_used", "campaign_date", "days")
        .agg(F.count("*").alias("n"), F.sum("acquisition_cost").alias("cost"))
        .filter(F.col("days").between(1, MAX_RUN_DAYS))
        .withColumn("rate", F.col("cost").cast("decimal(38,18)") / F.col("days"))
    )
    deltas = (
        spend_rates.selectExpr(
            "channel_used",
            "stack(2, campaign_date, n, rate, date_add(campaign_date, days), -n, -rate) AS (day, n, rate)",
        )
        .groupBy("channel_used", "day")
        .agg(F.sum("n").alias("n"), F.sum("rate").alias("rate"))
    )
    channel_window = Window.partitionBy("channel_used").orderBy("day")
    active_intervals = deltas.withColumns(
        {
            "active_campaigns": F.sum("n").over(channel_window),
            "daily_spend": F.sum("rate").over(channel_window).cast("double"),
            "lasts": F.datediff(F.lead("day").over(channel_window), "day"),
        }
    ).filter(F.col("active_campaigns") > 0)
    daily = active_intervals.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1))
    )
    return daily.select(
        "channel_used",
        F.date_add("day", "offset").alias("run_date"),
        "active_campaigns",
        "daily_spend",
    )
