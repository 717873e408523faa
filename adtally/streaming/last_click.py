"""Streaming last-click attribution: match each conversion to its visitor's last click.

A stream-stream join would pair every click of a visitor with every conversion, and requires a watermark that drops
late clicks. Instead, the feeds are unioned into one stream and each batch attributes only the conversions it can
affect: new conversions, and stored ones whose lookback window may contain one of its clicks.
"""

from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.attribution import attach_last_click, lookback_interval
from adtally.scaling.concurrency import run_concurrently
from adtally.scaling.joins import Lookup, join_lookup, join_null_safe
from adtally.scaling.ranges import build_range_filter
from adtally.sources.incremental import IncrementalStore, RowFilter
from adtally.sources.scratch import checkpoint_rows
from adtally.sources.store import Tables
from adtally.streaming.runner import StreamJob

CLICKS = "clicks"
MATCHES = "last_click_matches"

_CLICK_COLUMNS = ("visitor_id", "touched_at", "touch_id", "campaign_id", "channel_used")
_CONVERSION_COLUMNS = ("visitor_id", "converted_at", "conversion_id", "revenue")

# Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so stored rows also include a date column.
_DAY_COLUMN = "event_day"


def match_last_clicks(touchpoints: DataFrame, conversions: DataFrame) -> StreamJob:
    """Maintain ``last_click_matches``. A click that arrives after its conversion is still eligible for attribution."""
    clicks_df = touchpoints.filter(
        (F.col("touch_type") == "click") & F.col("visitor_id").isNotNull()
    )
    events = clicks_df.select(*_CLICK_COLUMNS).unionByName(
        conversions.select(*_CONVERSION_COLUMNS), allowMissingColumns=True
    )
    return StreamJob(events, _update_matches)


def matches(store: IncrementalStore) -> DataFrame:
    """Return each processed conversion with the touch id, campaign and channel of its last click."""
    output_columns = [
        "conversion_id",
        "visitor_id",
        "revenue",
        "touch_id",
        "campaign_id",
        "channel_used",
    ]
    return store.table(MATCHES).select(*output_columns)


def _with_event_day(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn(_DAY_COLUMN, F.col(timestamp_column).cast("date"))


def _update_matches(events: DataFrame, store: IncrementalStore) -> Tables:
    incoming_df = checkpoint_rows(events.distinct())
    is_click = F.col("touch_id").isNotNull()
    is_conversion = F.col("conversion_id").isNotNull()
    new_clicks_df = incoming_df.filter(is_click).select(*_CLICK_COLUMNS)

    @cache
    def get_time_ranges() -> Lookup:
        """Return the time ranges of stored clicks and conversions to read for each visitor in the batch."""
        by_visitor = incoming_df.filter(F.col("visitor_id").isNotNull()).groupBy(
            "visitor_id"
        )
        return Lookup.of_query(
            by_visitor.agg(
                (F.min("converted_at") - lookback_interval()).alias("clicks_from"),
                F.max("converted_at").alias("clicks_to"),
                F.min("touched_at").alias("conversions_from"),
                (F.max("touched_at") + lookback_interval()).alias("conversions_to"),
            )
        )

    def build_time_filter(timestamp_column: str, start: str, end: str) -> RowFilter:
        """Build a filter on each visitor's time range. Tables are sorted by day, so only pages in range are read."""
        in_range = cache(
            lambda: build_range_filter(
                _DAY_COLUMN,
                get_time_ranges().table.selectExpr(f"date({start})", f"date({end})"),
            )
        )

        def apply_filter(df: DataFrame) -> DataFrame:
            salt_columns = [
                name for name in ("conversion_id", "touch_id") if name in df.columns
            ]
            joined_df = join_lookup(
                df.filter(in_range()),
                get_time_ranges(),
                ["visitor_id"],
                spread_by=salt_columns,
            )
            return joined_df.filter(
                f"{timestamp_column} BETWEEN {start} AND {end}"
            ).select(*df.columns)

        return apply_filter

    existing_clicks_df = store.rows_so_far(
        CLICKS,
        new_clicks_df,
        build_time_filter("touched_at", "clicks_from", "clicks_to"),
    ).drop(_DAY_COLUMN)
    affected_df = store.rows_so_far(
        MATCHES,
        incoming_df,
        build_time_filter("converted_at", "conversions_from", "conversions_to"),
    )
    affected_df = checkpoint_rows(affected_df.drop(_DAY_COLUMN))

    # A stored match already holds the last eligible click from earlier batches, so the others need not be reread.
    candidates_df = incoming_df.unionByName(affected_df)
    clicks_df = (
        candidates_df.filter(is_click).select(*_CLICK_COLUMNS).union(existing_clicks_df)
    )
    attributed_df = attach_last_click(
        clicks_df, candidates_df.filter(is_conversion).select(*_CONVERSION_COLUMNS)
    ).select(*_CONVERSION_COLUMNS, "click.*")
    join_keys = ["conversion_id", "touch_id"]
    changes_df = checkpoint_rows(
        _with_event_day(
            join_null_safe(
                attributed_df, affected_df.select(*join_keys), join_keys, "left_anti"
            ),
            "converted_at",
        )
    )
    writes = {
        CLICKS: partial(
            store.append,
            CLICKS,
            _with_event_day(new_clicks_df, "touched_at"),
            [_DAY_COLUMN, "touch_id"],
        ),
        MATCHES: partial(
            store.merge,
            MATCHES,
            changes_df,
            ["conversion_id"],
            [_DAY_COLUMN, "conversion_id"],
        ),
    }
    return run_concurrently(store.spark, writes)
