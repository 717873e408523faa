"""Revision feed monitoring: daily volume and data quality metrics, and alerts on campaign ROI drops."""

from decimal import Decimal
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators import revisions
from adtally.operators.cleaning import all_not_null, drop_missing_required
from adtally.scaling.concurrency import run_concurrently
from adtally.scaling.joins import Lookup, join_lookup
from adtally.scaling.ranges import build_range_filter
from adtally.sources.incremental import DELETED, IncrementalStore, semi_join_filter
from adtally.sources.scratch import checkpoint_rows
from adtally.sources.store import Tables
from adtally.streaming.runner import StreamJob

DAILY_COUNTS = "daily_counts"
COUNTED_ITEMS = "counted"
ALERTS = "roi_drop_alerts"
ROI_HISTORY = "roi_history"

LATE_SECONDS = 3600
MIN_ROI_DROP = Decimal("1.0")

_ITEM_KEY = ("update_day", "is_update", "id")
_HISTORY_COLUMNS = (*revisions.REVISION_ORDER, "roi")


def monitor_feed(updates: DataFrame) -> StreamJob:
    """Maintain ``daily_counts``: distinct updates, distinct campaigns, and late and invalid updates per revision date.

    Each row is unpivoted into two items, an update and a campaign, each counted once per day. A batch deduplicates
    its items against the ``counted`` table, reading only the days present in the batch.
    """
    is_late = F.col("received_at") > F.col("updated_at") + F.expr(
        f"INTERVAL {LATE_SECONDS} SECONDS"
    )
    flagged_df = updates.withColumns({"late": is_late, "invalid": ~all_not_null()})
    items = flagged_df.selectExpr(
        "CAST(updated_at AS date) AS update_day",
        "stack(2, true, update_id, late, invalid, false, campaign_id, false, false) AS (is_update, id, late, invalid)",
    )
    return StreamJob(items.filter(F.col("id").isNotNull()), _count_new_items)


def _count_new_items(items: DataFrame, store: IncrementalStore) -> Tables:
    incoming_df = checkpoint_rows(items.distinct())
    duplicates_df = store.rows_so_far(
        COUNTED_ITEMS,
        incoming_df.select(*_ITEM_KEY),
        semi_join_filter(incoming_df, _ITEM_KEY),
    )
    new_items_df = checkpoint_rows(
        incoming_df.join(duplicates_df, list(_ITEM_KEY), "left_anti")
    )
    conditions = {
        "n_updates": "is_update",
        "n_campaigns": "NOT is_update",
        "n_late": "late",
        "n_invalid": "invalid",
    }
    deltas_df = new_items_df.selectExpr(
        "update_day",
        *[f"bigint({condition}) AS {name}" for name, condition in conditions.items()],
    )
    existing_df = store.rows_so_far(
        DAILY_COUNTS,
        deltas_df,
        semi_join_filter(new_items_df.select("update_day").distinct(), ["update_day"]),
    )
    daily_counts_df = (
        existing_df.union(deltas_df)
        .groupBy("update_day")
        .agg(*[F.sum(name).alias(name) for name in conditions])
    )
    writes = {
        COUNTED_ITEMS: partial(
            store.append, COUNTED_ITEMS, new_items_df.select(*_ITEM_KEY), _ITEM_KEY
        ),
        DAILY_COUNTS: partial(
            store.merge, DAILY_COUNTS, daily_counts_df, ["update_day"], ["update_day"]
        ),
    }
    return run_concurrently(store.spark, writes)


def alert_on_roi_drops(
    updates: DataFrame, min_drop: Decimal = MIN_ROI_DROP
) -> StreamJob:
    """Maintain ``roi_drop_alerts``: revisions whose ROI is at least ``min_drop`` below that of the previous revision.

    A late revision is inserted into the campaign's history in event-time order, so it can also update or retract the
    alert for the next revision. Other alerts are unaffected.
    """
    valid_df = drop_missing_required(updates).select("campaign_id", *_HISTORY_COLUMNS)
    return StreamJob(valid_df, partial(_update_alerts, min_drop=min_drop))


def _affected_history(arrived: DataFrame, store: IncrementalStore) -> DataFrame:
    """Return each affected campaign's history from the revision before its earliest incoming one, with a ``was_stored`` flag."""

    @cache
    def get_affected_campaigns() -> tuple[Lookup, Column]:
        earliest_updates = Lookup.of_query(
            arrived.groupBy("campaign_id").agg(F.min("updated_at").alias("since"))
        )
        return earliest_updates, build_range_filter(
            "campaign_id", earliest_updates.table.select("campaign_id", "campaign_id")
        )

    def filter_affected_campaigns(df: DataFrame) -> DataFrame:
        earliest_updates, in_range = get_affected_campaigns()
        joined_df = join_lookup(
            df.filter(in_range),
            earliest_updates,
            ["campaign_id"],
            spread_by=["update_id"],
        )
        # Revisions before the earliest incoming one share a null slot, so the aggregation keeps only the latest of them.
        return joined_df.selectExpr(
            *df.columns, "if(updated_at >= since, update_id, NULL) AS slot"
        )

    incoming_df = arrived.withColumn("slot", F.col("update_id"))
    existing_df = store.rows_so_far(ROI_HISTORY, incoming_df, filter_affected_campaigns)
    combined_df = existing_df.withColumn("was_stored", F.lit(True)).unionByName(
        incoming_df.withColumn("was_stored", F.lit(False))
    )
    deduplicated_df = combined_df.groupBy("campaign_id", "slot").agg(
        F.max(F.struct(*_HISTORY_COLUMNS, "was_stored")).alias("revision")
    )
    return deduplicated_df.select("campaign_id", "revision.*")


def _update_alerts(
    arrived: DataFrame, store: IncrementalStore, min_drop: Decimal
) -> Tables:
    history_df = checkpoint_rows(_affected_history(arrived, store))
    was_stored = F.col("was_stored")
    is_drop = revisions.is_roi_drop(min_drop)
    with_previous_df = revisions.with_previous_revision(history_df, "was_stored")
    changes_df = with_previous_df.filter(
        F.when(was_stored, ~F.col("previous.was_stored")).otherwise(is_drop)
    ).select(
        "update_id",
        "campaign_id",
        "roi",
        F.col("previous.update_id").alias("previous_update_id"),
        F.col("previous.roi").alias("previous_roi"),
        (~is_drop).alias(DELETED),
    )
    new_revisions_df = history_df.filter(~was_stored).drop("was_stored")
    writes = {
        ROI_HISTORY: partial(
            store.append, ROI_HISTORY, new_revisions_df, ["campaign_id", "update_id"]
        ),
        ALERTS: partial(store.merge, ALERTS, changes_df, ["update_id"]),
    }
    return run_concurrently(store.spark, writes)
