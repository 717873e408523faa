"""Apply campaign revisions. Each revision replaces the whole record, and the latest one takes precedence.

Revisions are ordered by version (``updated_at``, then ``update_id``), never by arrival. Tables store the version of
each row, so late, duplicate and replayed updates all converge on the same result.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero
from adtally.operators.cleaning import drop_missing_required
from adtally.scaling.windows import SlicedWindow, over_preceding

REVISION_ORDER = ("updated_at", "update_id")

# Additive summary metrics that revisions adjust, each mapped to the expression it sums and its result type.
SUM_METRICS = {
    "total_clicks": ("clicks", "bigint"),
    "total_impressions": ("impressions", "bigint"),
    "total_acquisition_cost": ("acquisition_cost", "decimal(22,2)"),
    "total_roi": ("roi", "decimal(18,4)"),
    "num_campaigns": ("1", "bigint"),
    "n_clicks": ("int(clicks IS NOT NULL)", "bigint"),
    "n_impressions": ("int(impressions IS NOT NULL)", "bigint"),
}


def with_null_revision(campaigns: DataFrame) -> DataFrame:
    """Add null version columns, so that any update supersedes these records."""
    return campaigns.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS updated_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def latest_per_campaign(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each campaign. Aggregating handles skew when one campaign dominates the feed."""
    latest_df = records.groupBy("campaign_id").agg(
        F.max(F.struct(*REVISION_ORDER, *columns)).alias("latest")
    )
    return latest_df.select("campaign_id", "latest.*")


def latest_revisions(updates: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the id, version and ``columns`` of each campaign's latest valid update."""
    return latest_per_campaign(drop_missing_required(updates), columns)


def filter_newer_revisions(revisions: DataFrame, current_df: DataFrame) -> DataFrame:
    """Keep revisions newer than their campaign's current record, and add that record as ``replaced`` (null if none)."""
    existing_df = current_df.select(
        "campaign_id", F.struct(*current_df.columns).alias("replaced")
    )
    existing_version = F.struct(*[f"replaced.{name}" for name in REVISION_ORDER])
    return revisions.join(existing_df, "campaign_id", "left").filter(
        F.struct(*REVISION_ORDER) > existing_version
    )


def to_signed_records(changes: DataFrame) -> DataFrame:
    """Convert the output of ``filter_newer_revisions`` to insertions (``sign`` 1) and retractions (``sign`` -1)."""
    insertions = changes.drop("replaced").withColumn("sign", F.lit(1))
    retractions = changes.filter(F.col("replaced").isNotNull()).select(
        "replaced.*", F.lit(-1).alias("sign")
    )
    return insertions.unionByName(retractions)


def delta_aggregates(metrics: Sequence[str]) -> list[Column]:
    """Build aggregate expressions that compute each metric's delta from signed records. Nulls count as zero."""
    sign = F.col("sign").cast("bigint")
    return [
        coalesce_zero(F.sum(F.expr(SUM_METRICS[name][0]) * sign))
        .cast(SUM_METRICS[name][1])
        .alias(name)
        for name in metrics
    ]


def apply_deltas(
    stored_df: DataFrame, deltas: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the stored metrics by key. ``was_stored`` indicates whether the key already had a row."""
    combined_df = stored_df.select(
        *keys, *metrics, F.lit(True).alias("was_stored")
    ).union(deltas.select(*keys, *metrics, F.lit(False)))
    sum_exprs = [F.sum(name).cast(SUM_METRICS[name][1]).alias(name) for name in metrics]
    return combined_df.groupBy(*keys).agg(
        *sum_exprs, F.max("was_stored").alias("was_stored")
    )


def with_previous_revision(revisions: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``previous``: the version, ROI and ``extra_columns`` of the campaign's prior revision. Expects no duplicates."""
    revision_window = SlicedWindow.by_sample(["campaign_id"], REVISION_ORDER, revisions)
    annotated_df = revision_window.annotate(
        revisions,
        previous=over_preceding(
            F.max, F.struct(*REVISION_ORDER, "roi", *extra_columns)
        ),
    )
    return annotated_df.select(*revisions.columns, "previous")


def is_roi_drop(min_drop: Decimal) -> Column:
    """Return a predicate that a revision's ROI is at least ``min_drop`` below that of its ``previous`` revision."""
    return F.coalesce(
        F.col("previous.roi") - F.col("roi") >= F.lit(min_drop), F.lit(False)
    )
