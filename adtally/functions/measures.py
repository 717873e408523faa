"""Shared definitions of the reporting measures.

Campaigns are first aggregated into additive totals, which can be rolled up, stored and updated with deltas.
Means and rates are expressions over those totals. Catalyst prunes the totals that a report does not use.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.arithmetic import (
    exact_mean_sort_key,
    rounded_percentage,
    rounded_ratio,
)

TOTAL_EXPRESSIONS = {
    "num_campaigns": "count(1)",
    "total_clicks": "sum(clicks)",
    "total_impressions": "sum(impressions)",
    "total_acquisition_cost": "sum(acquisition_cost)",
    "total_roi": "sum(roi)",
    "n_roi": "count(roi)",
    "total_conversion_rate": "sum(conversion_rate)",
    "n_conversion_rate": "count(conversion_rate)",
    "total_engagement_score": "sum(engagement_score)",
    "n_engagement_score": "count(engagement_score)",
}


def totals(*names: str) -> list[Column]:
    """Return the named additive aggregates over campaign rows, or all of them by default."""
    return [
        F.expr(f"{TOTAL_EXPRESSIONS[name]} AS {name}")
        for name in names or TOTAL_EXPRESSIONS
    ]


def avg_roi() -> Column:
    """Return the unweighted mean ROI, rounded to 2 decimal places."""
    return rounded_ratio(F.col("total_roi"), F.col("n_roi")).alias("avg_roi")


def mean_roi() -> Column:
    """Return the unweighted mean ROI without rounding."""
    return F.try_divide(F.col("total_roi").cast("double"), F.col("n_roi")).alias(
        "mean_roi"
    )


def mean_roi_desc_key() -> Column:
    """Build a sort key whose ascending order puts the highest exact mean ROI first."""
    return exact_mean_sort_key(-F.col("total_roi"), F.col("n_roi"))


def avg_conversion_rate_pct() -> Column:
    """Return the unweighted mean conversion rate in percent, rounded to 2 decimal places."""
    rate = rounded_percentage(
        F.col("total_conversion_rate"), F.col("n_conversion_rate")
    )
    return rate.alias("avg_conversion_rate_pct")


def avg_engagement_score() -> Column:
    """Return the mean engagement score, rounded to 2 decimal places."""
    return rounded_ratio(
        F.col("total_engagement_score"), F.col("n_engagement_score")
    ).alias("avg_engagement_score")


def overall_ctr() -> Column:
    """Return the overall CTR in percent, rounded to 2 decimal places. This is a ratio of sums, not a mean of ratios."""
    return rounded_percentage(F.col("total_clicks"), F.col("total_impressions")).alias(
        "overall_ctr"
    )
