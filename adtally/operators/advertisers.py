"""Per-advertiser reports.

Company cardinality grows with the data, and the key is skewed: one company may own a third of all campaigns. These
reports therefore never sort all companies in a single task or collect one company's campaigns in one place.
"""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import rounded_ratio
from adtally.functions.measures import avg_roi, mean_roi_desc_key
from adtally.functions.names import fold_name
from adtally.operators.totals import totals_by
from adtally.scaling.concurrency import run_concurrently
from adtally.scaling.quantiles import group_quantiles
from adtally.scaling.windows import SlicedWindow, rank_descending
from adtally.schemas import MONEY_TOTAL_TYPE
from adtally.sources.scratch import checkpoint_rows

_ROI_TOTALS = ("num_campaigns", "total_roi", "n_roi")


def _drop_null_company(campaigns: DataFrame) -> DataFrame:
    return campaigns.filter(F.col("company").isNotNull())


def company_scorecard(campaigns: DataFrame) -> DataFrame:
    """Return each company's spend, spend rank, mean and median ROI, channel count and best channel."""
    valid_campaigns = _drop_null_company(campaigns)
    jobs = {
        "ranked": partial(_rank_by_spend, valid_campaigns),
        "medians": partial(_median_roi, valid_campaigns),
    }
    ranked, medians = run_concurrently(campaigns.sparkSession, jobs).values()
    return ranked.join(medians, "company").select(
        "company",
        "num_campaigns",
        "total_acquisition_cost",
        F.col("rank").alias("spend_rank"),
        avg_roi(),
        F.col("median_roi").cast("decimal(9,5)"),
        "n_channels",
        "best_channel",
    )


def _rank_by_spend(campaigns: DataFrame) -> DataFrame:
    channel_sort_key = F.when(
        F.col("channel_used").isNotNull(), F.struct(mean_roi_desc_key(), "channel_used")
    )
    companies = (
        totals_by(campaigns, "company", "channel_used")
        .groupBy("company")
        .agg(
            *[F.sum(name).alias(name) for name in _ROI_TOTALS],
            F.sum("total_acquisition_cost")
            .cast(MONEY_TOTAL_TYPE)
            .alias("total_acquisition_cost"),
            F.count("channel_used").alias("n_channels"),
            F.min(channel_sort_key)["channel_used"].alias("best_channel"),
        )
    )
    return rank_descending(
        checkpoint_rows(companies),
        [],
        "total_acquisition_cost",
        10_000,
        spread_by=["company"],
    )


def _median_roi(campaigns: DataFrame) -> DataFrame:
    roi_window = SlicedWindow.by_sample(["company"], ["roi", "campaign_id"], campaigns)
    return checkpoint_rows(
        group_quantiles(campaigns, roi_window, quantiles={"median_roi": Decimal("0.5")})
    )


def company_rolling_kpis(campaigns: DataFrame, days: int = 30) -> DataFrame:
    """Compute each company's rolling KPIs over the ``days`` calendar days ending on each campaign start date."""
    daily_totals = totals_by(
        _drop_null_company(campaigns).filter(F.col("campaign_date").isNotNull()),
        "company",
        "campaign_date",
    )
    window = (
        Window.partitionBy("company")
        .orderBy(F.unix_date("campaign_date"))
        .rangeBetween(1 - days, 0)
    )
    return daily_totals.select(
        "company",
        "campaign_date",
        F.sum("num_campaigns").over(window).alias(f"campaigns_{days}d"),
        F.sum("total_clicks").over(window).alias(f"clicks_{days}d"),
        F.sum("total_acquisition_cost")
        .over(window)
        .cast(MONEY_TOTAL_TYPE)
        .alias(f"cost_{days}d"),
        rounded_ratio(
            F.sum("total_roi").over(window), F.sum("n_roi").over(window)
        ).alias(f"avg_roi_{days}d"),
    )


def company_performance_folded(campaigns: DataFrame) -> DataFrame:
    """Return ROI by normalised company name, reporting each company under its most frequent spelling."""
    spellings = totals_by(_drop_null_company(campaigns), "company").withColumn(
        "folded", fold_name("company")
    )
    companies = spellings.groupBy("folded").agg(
        F.min(F.struct(-F.col("num_campaigns"), "company"))["company"].alias("company"),
        F.count("*").alias("n_spellings"),
        *[F.sum(name).alias(name) for name in _ROI_TOTALS],
    )
    return companies.select("company", "n_spellings", "num_campaigns", avg_roi())
