"""Cohort analysis of customer orders and revenue by acquisition channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero
from adtally.functions.features import month_number, month_number_label
from adtally.operators.cleaning import all_not_null
from adtally.schemas import MONEY_TOTAL_TYPE


def acquisition_cohort_value(
    touchpoints: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Return monthly orders and revenue for each cohort, defined by first-touch channel and month of first order.

    A customer is attributed to their first touchpoint with a non-null channel, unless it came after their first order.
    Both inputs are aggregated before the join, so a shared visitor id yields one touchpoint and one row per month.
    """
    orders = conversions.filter(all_not_null(["visitor_id"]))
    orders = orders.select(
        "conversion_id", "visitor_id", "converted_at", "revenue"
    ).distinct()
    monthly_orders = orders.groupBy(
        "visitor_id", month_number("converted_at").alias("month")
    ).agg(
        F.min("converted_at").alias("earliest"),
        F.count("*").alias("n_conversions"),
        F.sum(coalesce_zero("revenue")).alias("revenue"),
    )
    monthly_orders = monthly_orders.withColumn(
        "won_at", F.min("earliest").over(Window.partitionBy("visitor_id"))
    )

    touches_by_visitor = touchpoints.filter(
        all_not_null(["visitor_id", "channel_used"])
    ).groupBy("visitor_id")
    first_touches = touches_by_visitor.agg(
        F.min(F.struct("touched_at", "touch_id", "channel_used")).alias("first")
    )
    channel = F.when(
        F.col("first.touched_at") <= F.col("won_at"), F.col("first.channel_used")
    ).alias("channel_used")
    cohorts = monthly_orders.join(first_touches, "visitor_id", "left")
    cohorts = cohorts.groupBy(
        channel, month_number("won_at").alias("cohort"), "month"
    ).agg(
        F.count("*").alias("active_customers"),
        F.sum("n_conversions").alias("n_conversions"),
        F.sum("revenue").cast(MONEY_TOTAL_TYPE).alias("revenue"),
    )

    cohort_window = Window.partitionBy("channel_used", "cohort").orderBy("month")
    cohort_size = F.first("active_customers").over(cohort_window)
    cumulative_revenue = F.sum("revenue").over(cohort_window)
    return cohorts.select(
        "channel_used",
        month_number_label(F.col("cohort")).alias("cohort_month"),
        month_number_label(F.col("month")).alias("order_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_customers"),
        "active_customers",
        "n_conversions",
        "revenue",
        cumulative_revenue.cast(MONEY_TOTAL_TYPE).alias("cumulative_revenue"),
        (cumulative_revenue.cast("double") / cohort_size).alias("revenue_per_customer"),
    )
