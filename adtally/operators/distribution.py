"""ROI distribution: data for scatter plots, histograms and box plots, and significance tests between channels."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero, integer_divide
from adtally.functions.measures import mean_roi, totals
from adtally.scaling.joins import Lookup, join_lookup
from adtally.scaling.quantiles import QUARTILES, group_quantiles
from adtally.scaling.windows import SlicedWindow
from adtally.sources.scratch import checkpoint_rows

# Critical z-value for a two-sided test at the 5% significance level.
Z_95 = 1.96

_HASH_RANGE = 2**32


def roi_cost_points(campaigns: DataFrame) -> DataFrame:
    """Return all points for the scatter plot of ROI against cost."""
    return campaigns.select("campaign_id", "acquisition_cost", "roi")


def roi_cost_sample(
    campaigns: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Sample the scatter plot points by a hash of the campaign id, so the result is independent of row order."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "campaign_id"), F.lit(_HASH_RANGE))
    return roi_cost_points(campaigns).filter(
        hash_bucket < round(fraction * _HASH_RANGE)
    )


def roi_cost_grid(
    campaigns: DataFrame, cost_step: int = 1000, roi_step: Decimal = Decimal("0.5")
) -> DataFrame:
    """Count the campaigns in each cell of a cost-by-ROI grid. Cells are identified by their lower bounds."""
    cost_from = (F.floor(F.col("acquisition_cost") / cost_step) * cost_step).cast(
        "bigint"
    )
    roi_from = (F.floor(F.col("roi") / F.lit(roi_step)) * F.lit(roi_step)).cast(
        "decimal(6,1)"
    )
    cells = campaigns.groupBy(cost_from.alias("cost_from"), roi_from.alias("roi_from"))
    return cells.agg(F.count("*").alias("num_campaigns"))


def roi_histogram(campaigns: DataFrame, bins: int = 20) -> DataFrame:
    """Count campaigns in equal-width bins from min to max ROI, keeping empty bins. The last bin includes the max."""
    roi_range = campaigns.agg(
        F.min("roi").alias("low"), (F.max("roi") - F.min("roi")).alias("span")
    )
    bounds = roi_range.select(F.struct("low", "span")).scalar()
    bin_number = F.least(
        integer_divide((F.col("roi") - bounds["low"]) * bins, bounds["span"]) + 1,
        F.lit(bins),
    )
    roi_counts = campaigns.filter(F.col("roi").isNotNull()).groupBy("roi").count()
    bin_counts = (
        roi_counts.withColumn("bin", bin_number.cast("int"))
        .groupBy("bin")
        .agg(F.sum("count").alias("count"))
    )

    all_bins = roi_range.filter(F.col("low").isNotNull()).withColumn(
        "bin", F.explode(F.sequence(F.lit(1), F.lit(bins)))
    )
    edges = {"bin_from": F.col("bin") - 1, "bin_to": F.col("bin")}
    return all_bins.join(F.broadcast(bin_counts), "bin", "left").select(
        "bin",
        *[
            (F.col("low") + F.col("span") * index / bins)
            .cast("decimal(12,6)")
            .alias(name)
            for name, index in edges.items()
        ],
        coalesce_zero("count").alias("num_campaigns"),
    )


def roi_spread_by_channel(campaigns: DataFrame) -> DataFrame:
    """Return each channel's exact ROI quartiles and its counts of outliers more than 1.5 IQR outside them."""
    roi_counts = checkpoint_rows(campaigns.groupBy("channel_used", "roi").count())
    quartiles = group_quantiles(
        roi_counts,
        SlicedWindow.by_value(["channel_used"], ["roi"], F.floor("roi")),
        "count",
    )
    quartile_lookup = Lookup.of_query(
        quartiles.withColumns(
            {name: F.col(name).cast("decimal(12,6)") for name in QUARTILES}
        )
    )
    return (
        join_lookup(roi_counts, quartile_lookup, ["channel_used"], spread_by=["roi"])
        .groupBy("channel_used", F.col("n_values").alias("num_campaigns"), *QUARTILES)
        .agg(
            F.expr(
                "sum(if(roi < p25 - 1.5 * (p75 - p25), count, 0)) AS n_low_outliers"
            ),
            F.expr(
                "sum(if(roi > p75 + 1.5 * (p75 - p25), count, 0)) AS n_high_outliers"
            ),
        )
    )


def channel_roi_comparison(campaigns: DataFrame, z_critical: float = Z_95) -> DataFrame:
    """Run a z-test on the difference in mean ROI for each pair of non-null channels with at least two campaigns each.

    Pairs are built from the per-channel summaries only: each gets a row number and is joined to all higher numbers.
    """
    variance = F.when(F.min("roi") < F.max("roi"), F.var_samp("roi")).otherwise(0.0)
    channel_stats = (
        campaigns.filter(F.col("channel_used").isNotNull())
        .groupBy(F.col("channel_used").alias("channel"))
        .agg(*totals("total_roi", "n_roi"), variance.alias("variance"))
        .filter(F.col("n_roi") >= 2)
    )
    indexed_df = channel_stats.select(
        F.struct(
            "channel", F.col("n_roi").alias("n"), mean_roi().alias("mean"), "variance"
        ).alias("summary"),
        F.row_number().over(Window.orderBy("channel")).alias("number"),
    )
    right_df = indexed_df.filter(F.col("number") > 1).select(
        F.col("summary").alias("b"),
        F.explode(F.sequence(F.lit(1), F.col("number") - 1)).alias("number"),
    )
    pairs = indexed_df.withColumnRenamed("summary", "a").join(right_df, "number")
    std_error = F.sqrt(
        F.col("a.variance") / F.col("a.n") + F.col("b.variance") / F.col("b.n")
    )
    return pairs.select(
        *[
            F.col(f"{side}.{field}").alias(f"{field}_{side}")
            for field in ("channel", "n", "mean")
            for side in "ab"
        ],
        std_error.alias("std_error"),
        (F.abs(F.col("a.mean") - F.col("b.mean")) > z_critical * std_error).alias(
            "is_significant"
        ),
    )
