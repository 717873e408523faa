"""KPI tables maintained incrementally from streams of new campaigns and campaign revisions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions import measures
from adtally.functions.arithmetic import rounded_ratio
from adtally.functions.features import month_number, month_number_label
from adtally.operators import revisions
from adtally.scaling.concurrency import run_concurrently
from adtally.session import clone_session
from adtally.sources.incremental import IncrementalStore, semi_join_filter
from adtally.sources.scratch import checkpoint_rows
from adtally.sources.store import Tables
from adtally.streaming.runner import StreamJob

MONTHLY_KPIS = "monthly_kpis"
CHANNEL_KPIS = "channel_kpis"
LATEST_REVISIONS = "latest_revisions"

MONTHLY_STATE_PARTITIONS = 8

_INPUT_COLUMNS = ("channel_used", "clicks", "impressions", "acquisition_cost", "roi")
_METRICS = tuple(revisions.SUM_METRICS)


def small_state_session(spark: SparkSession) -> SparkSession:
    """Return a session with few shuffle partitions for the monthly KPI stream, as each commits a state file per batch."""
    return clone_session(
        spark, {"spark.sql.shuffle.partitions": str(MONTHLY_STATE_PARTITIONS)}
    )


def track_monthly_kpis(campaigns: DataFrame) -> StreamJob:
    """Maintain ``monthly_kpis`` from a stream of new campaigns. The state store holds one row per channel and month."""
    totals_df = campaigns.groupBy(
        "channel_used", month_number().alias("month_number")
    ).agg(
        *measures.totals(
            "num_campaigns",
            "total_clicks",
            "total_acquisition_cost",
            "total_roi",
            "n_roi",
        )
    )
    kpis_df = totals_df.select(
        "channel_used",
        month_number_label(F.col("month_number")).alias("campaign_month"),
        "num_campaigns",
        F.col("total_clicks").alias("monthly_clicks"),
        F.col("total_acquisition_cost").alias("monthly_cost"),
        measures.avg_roi().alias("monthly_avg_roi"),
    )
    return StreamJob(kpis_df, _merge_monthly_kpis, output_mode="update")


def _merge_monthly_kpis(changed: DataFrame, store: IncrementalStore) -> Tables:
    return {
        MONTHLY_KPIS: store.merge(
            MONTHLY_KPIS, changed, ["channel_used", "campaign_month"]
        )
    }


def track_channel_kpis(updates: DataFrame) -> StreamJob:
    """Maintain ``channel_kpis`` from a stream of revisions, counting only the latest revision of each campaign.

    Streaming aggregations do not support retractions, so each batch looks up the revisions it supersedes,
    subtracts them from their channel totals and adds the new ones.
    """
    return StreamJob(
        updates.select("campaign_id", *revisions.REVISION_ORDER, *_INPUT_COLUMNS),
        _update_channel_kpis,
    )


def channel_kpis(store: IncrementalStore) -> DataFrame:
    """Return the channel KPIs without the internal counters used for incremental updates."""
    kpi_columns = [
        "num_campaigns",
        "total_clicks",
        "total_impressions",
        "total_acquisition_cost",
        "avg_roi",
    ]
    return store.table(CHANNEL_KPIS).select("channel_used", *kpi_columns)


def _update_channel_kpis(updates: DataFrame, store: IncrementalStore) -> Tables:
    incoming_df = checkpoint_rows(revisions.latest_revisions(updates, _INPUT_COLUMNS))
    existing_df = store.rows_so_far(
        LATEST_REVISIONS, incoming_df, semi_join_filter(incoming_df, ["campaign_id"])
    )
    newer_df = checkpoint_rows(
        revisions.filter_newer_revisions(incoming_df, existing_df)
    )
    deltas_df = (
        revisions.to_signed_records(newer_df)
        .groupBy("channel_used")
        .agg(*revisions.delta_aggregates(_METRICS))
    )
    totals_df = revisions.apply_deltas(
        store.rows_so_far(CHANNEL_KPIS, deltas_df),
        deltas_df,
        ["channel_used"],
        _METRICS,
    )
    kpis_df = totals_df.filter(F.col("num_campaigns") > 0).withColumns(
        {
            "total_clicks": F.when(F.col("n_clicks") > 0, F.col("total_clicks")),
            "total_impressions": F.when(
                F.col("n_impressions") > 0, F.col("total_impressions")
            ),
            "avg_roi": rounded_ratio(F.col("total_roi"), F.col("num_campaigns")),
        }
    )
    latest_df = newer_df.drop("replaced")
    writes = {
        LATEST_REVISIONS: partial(
            store.merge, LATEST_REVISIONS, latest_df, ["campaign_id"], ["campaign_id"]
        ),
        CHANNEL_KPIS: partial(store.write, CHANNEL_KPIS, kpis_df.drop("was_stored")),
    }
    return run_concurrently(store.spark, writes)
