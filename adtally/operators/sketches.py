"""Approximate aggregations using fixed-size sketches, for tables too large for the exact reports.

A large scan has hundreds of thousands of tasks, each emitting one sketch per group, so the sketches are merged in
two stages: first within groups of tasks, then across those groups.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from adtally.functions.features import month_number, month_number_label
from adtally.operators.cleaning import all_not_null
from adtally.scaling.quantiles import QUARTILES
from adtally.schemas import MEASURE_COLUMNS

# A KLL sketch of this size has a rank error of at most 0.03% with 99% confidence.
QUANTILE_SKETCH_SIZE = 10_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

# The frequent-items sketch has a maximum count error of about 3.5 * row count / TRACKED_COMPANIES.
TRACKED_COMPANIES = 6000

MERGE_GROUPS = 256


def _group_by_merge_group(df: DataFrame, *keys: Column | str) -> GroupedData:
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS).groupBy(
        *keys, "merge_group"
    )


def approx_quartiles(
    campaigns: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Return the exact count and approximate quartiles of every measure for each channel."""
    partial_sketches = _group_by_merge_group(
        campaigns.select("channel_used", *MEASURE_COLUMNS), "channel_used"
    ).agg(
        *[
            F.kll_sketch_agg_double(F.col(name).cast("double"), sketch_size).alias(name)
            for name in MEASURE_COLUMNS
        ]
    )
    sketches = partial_sketches.unpivot(
        ["channel_used"], list(MEASURE_COLUMNS), "column_name", "sketch"
    )
    merged_df = sketches.groupBy("channel_used", "column_name").agg(
        F.kll_merge_agg_double("sketch").alias("sketch")
    )
    n_values = F.kll_sketch_get_n_double("sketch")
    quartiles = [
        F.when(
            n_values > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(float(probability))),
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]
    return merged_df.select(
        "channel_used", "column_name", n_values.alias("n_values"), *quartiles
    )


def approx_distinct_companies(campaigns: DataFrame) -> DataFrame:
    """Estimate distinct companies per channel and month, reusing the same sketches for the ``all`` period."""
    required_columns = ["company", "channel_used", "campaign_date"]
    valid_df = campaigns.select(*required_columns).filter(
        all_not_null(required_columns)
    )
    # Hash the company name because the sketch ignores empty strings, which are valid names here.
    monthly_sketches = _group_by_merge_group(
        valid_df, "channel_used", month_number().alias("month_number")
    ).agg(
        F.count("*").alias("num_campaigns"),
        F.hll_sketch_agg(F.xxhash64("company"), HLL_BITS).alias("sketch"),
    )
    period_sketches = monthly_sketches.withColumn(
        "period",
        F.explode(F.array(month_number_label(F.col("month_number")), F.lit("all"))),
    )
    return period_sketches.groupBy("channel_used", "period").agg(
        F.sum("num_campaigns").alias("num_campaigns"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_companies"),
    )


def frequent_companies(campaigns: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all companies with at least ``min_share`` of campaigns and none below half that, ignoring null companies."""
    # Add a null row because Spark cannot combine zero sketches. It is neither counted nor reported.
    null_row = campaigns.sparkSession.sql("SELECT CAST(NULL AS string) AS company")
    companies = (
        campaigns.select("company").filter(F.col("company").isNotNull()).union(null_row)
    )
    sketches = _group_by_merge_group(companies).agg(
        F.count("company").alias("n"),
        F.expr(f"approx_top_k_accumulate(company, {TRACKED_COMPANIES}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_COMPANIES}), {int(2 / min_share) + 1})"
    estimates = sketches.selectExpr("sum(n) AS n", f"{top_k_expr} AS leaders").select(
        "n", F.inline("leaders")
    )
    # The threshold is midway between min_share / 2 and min_share, to allow for sketch error in either direction.
    frequent_df = estimates.filter(
        F.col("item").isNotNull() & (F.col("count") >= 0.75 * min_share * F.col("n"))
    )
    return frequent_df.select(
        F.col("item").alias("company"), F.col("count").alias("approx_campaigns")
    )
