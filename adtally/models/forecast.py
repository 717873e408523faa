"""Forecast monthly clicks from trend and seasonality.

A series is modelled as ``log(clicks) = level of the calendar month + growth * time``, fitted by closed-form least
squares using window functions. A low-volume channel's series is mostly noise, so its forecast is blended with its
share of the pooled forecast for all channels. The channel's own forecast gets more weight as its campaign count grows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero
from adtally.functions.features import month_number_label
from adtally.operators.trends import monthly_channel_totals
from adtally.sources.scratch import checkpoint_rows

HOLDOUT_MONTHS = 3

# Monthly campaign count at which a channel's own forecast and the pooled forecast have equal weight.
EVEN_WEIGHT_CAMPAIGNS = 2000

# Half-life of the exponential weights used to average a channel's share of total clicks.
SHARE_HALF_LIFE_MONTHS = 12


def monthly_clicks_forecast(
    campaigns: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Return each channel's actual and forecast clicks for the holdout months, training only on earlier months."""
    month = F.col("month_number")
    cutoff = F.col("last_month") - holdout_months
    series = checkpoint_rows(
        monthly_channel_totals(campaigns)
        .filter(F.col("first_month") <= cutoff)
        .select(
            "channel_used",
            "month_number",
            coalesce_zero("total_clicks").alias("actual_clicks"),
            F.when(
                month <= cutoff, F.greatest(coalesce_zero("total_clicks"), F.lit(0))
            ).alias("known_clicks"),
            F.when(month <= cutoff, coalesce_zero("num_campaigns")).alias(
                "known_campaigns"
            ),
            F.pow(0.5, (cutoff - month) / SHARE_HALF_LIFE_MONTHS).alias("recency"),
        )
    )
    pooled = _with_fitted_values(
        series.groupBy("month_number").agg(F.sum("known_clicks").alias("known_clicks")),
        [],
    )
    pooled = pooled.withColumnsRenamed(
        {"known_clicks": "all_clicks", "fit": "pooled_fit"}
    )
    joined = _with_fitted_values(series, ["channel_used"]).join(pooled, "month_number")

    channel_window = Window.partitionBy("channel_used")
    weighted_clicks = [
        F.sum(F.col("recency") * F.col(name)).over(channel_window)
        for name in ("known_clicks", "all_clicks")
    ]
    volume = F.avg("known_campaigns").over(channel_window)
    weights = {
        "share": coalesce_zero(F.try_divide(*weighted_clicks)),
        "own_weight": volume / (volume + EVEN_WEIGHT_CAMPAIGNS),
    }
    holdout = joined.withColumns(weights).filter(F.col("known_clicks").isNull())
    return holdout.select(
        "channel_used",
        month_number_label(month).alias("campaign_month"),
        "actual_clicks",
        F.expr(
            "own_weight * fit + (1 - own_weight) * share * pooled_fit AS forecast_clicks"
        ),
    )


def _with_fitted_values(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``fit`` to every month of each series. Months without clicks are excluded from training as outages."""
    month = F.col("month_number")
    series_window = Window.partitionBy(*keys)
    season_window = Window.partitionBy(*keys, month % 12)
    has_clicks = F.col("known_clicks") > 0
    points = series.withColumns(
        {"x": F.when(has_clicks, month), "y": F.when(has_clicks, F.log("known_clicks"))}
    )
    # Fall back to the series mean for calendar months with no observations.
    with_means = points.withColumns(
        {
            f"mean_{v}": F.coalesce(
                F.avg(v).over(season_window), F.avg(v).over(series_window)
            )
            for v in "xy"
        }
    )
    dx = F.col("x") - F.col("mean_x")
    dy = F.col("y") - F.col("mean_y")
    growth = coalesce_zero(
        F.try_divide(
            F.sum(dx * dy).over(series_window), F.sum(dx * dx).over(series_window)
        )
    )
    # Cap extrapolated growth at e times the highest observed monthly clicks.
    log_fit = F.least(
        F.col("mean_y") + growth * (month - F.col("mean_x")),
        F.max("y").over(series_window) + 1,
    )
    return with_means.select(
        *series.columns, coalesce_zero(F.exp(log_fit)).alias("fit")
    )
