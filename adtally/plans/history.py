"""Campaign history as a type 2 slowly changing dimension (SCD2), with a validity period for each version.

A no-op update creates no version, but it can become a real change if a late-arriving update precedes it. The
deduplicated updates are therefore stored alongside the versions, and each batch rebuilds the versions of the affected
campaigns.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.sql_text import sql_literal
from adtally.operators import revisions
from adtally.operators.cleaning import drop_missing_required
from adtally.scaling.concurrency import run_concurrently
from adtally.scaling.sieve import Sieve
from adtally.scaling.windows import SlicedWindow, over_following, over_preceding
from adtally.schemas import CAMPAIGN_COLUMNS
from adtally.sources.incremental import (
    ADDED,
    DELETED,
    IncrementalStore,
    semi_join_filter,
)
from adtally.sources.scratch import checkpoint_rows

VERSIONS = "campaign_versions"
COUNTED_UPDATES = "counted_updates"

_VERSION_KEY = ("campaign_id", "version")
_EVENT_TIME_KEY = ("campaign_id", "updated_at")
_STATE_COLUMNS = ("update_id", *CAMPAIGN_COLUMNS[1:])


def initialize_history(campaigns: DataFrame, store: IncrementalStore) -> DataFrame:
    """Store each campaign as version 1 with an unbounded validity period, replacing any existing history."""
    initial = revisions.with_null_revision(campaigns).withColumns(
        {"version": F.lit(1), "valid_to": F.col("updated_at")}
    )
    tables = {
        VERSIONS: store.write(
            VERSIONS, _select_version_columns(initial), order=_VERSION_KEY
        )
    }
    if COUNTED_UPDATES in store.tables:
        tables[COUNTED_UPDATES] = store.write(
            COUNTED_UPDATES, store.table(COUNTED_UPDATES).filter(F.lit(False))
        )
    store.publish(tables)
    return store.table(VERSIONS)


def merge_history(updates: DataFrame, store: IncrementalStore) -> DataFrame:
    """Merge updates into the history and return it.

    The merge is idempotent and handles out-of-order updates. Only changed versions are written.
    """
    incoming = checkpoint_rows(
        drop_missing_required(updates).select(
            *_EVENT_TIME_KEY, *_STATE_COLUMNS, F.lit(False).alias("was_stored")
        )
    )
    affected_ids = checkpoint_rows(incoming.select("campaign_id").distinct())
    old_versions = checkpoint_rows(
        store.read(
            store.published(VERSIONS),
            semi_join_filter(affected_ids, ["campaign_id"], ["version"]),
        )
    )
    stored_updates = store.rows_so_far(
        COUNTED_UPDATES,
        incoming,
        semi_join_filter(affected_ids, ["campaign_id"], ["update_id"]),
    )
    initial_states = old_versions.filter(F.col("update_id").isNull()).withColumnRenamed(
        "valid_from", "updated_at"
    )
    stored_states = stored_updates.select(*_EVENT_TIME_KEY, *_STATE_COLUMNS).union(
        initial_states.select(*_EVENT_TIME_KEY, *_STATE_COLUMNS)
    )
    states = checkpoint_rows(
        _latest_per_timestamp(
            incoming.unionByName(stored_states.withColumn("was_stored", F.lit(True)))
        )
    )

    new_updates = states.filter(~F.col("was_stored")).drop("was_stored")
    changes = _diff_versions(old_versions, checkpoint_rows(_build_versions(states)))
    merges = {
        VERSIONS: partial(store.merge, VERSIONS, changes, _VERSION_KEY, _VERSION_KEY),
        COUNTED_UPDATES: partial(
            store.merge, COUNTED_UPDATES, new_updates, _EVENT_TIME_KEY, _EVENT_TIME_KEY
        ),
    }
    store.publish(run_concurrently(store.spark, merges))
    return store.table(VERSIONS)


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the campaign table as of a UTC timestamp, usable as input to any report."""
    timestamp_sql = sql_literal(timestamp, "timestamp_ntz")
    is_valid = f"(valid_from IS NULL OR valid_from <= {timestamp_sql}) AND (valid_to IS NULL OR valid_to > {timestamp_sql})"
    return history.filter(is_valid).select(*CAMPAIGN_COLUMNS)


def _latest_per_timestamp(states: DataFrame) -> DataFrame:
    latest_state = F.max(F.struct(*_STATE_COLUMNS, "was_stored")).alias("last")
    return (
        states.groupBy(*_EVENT_TIME_KEY)
        .agg(latest_state)
        .select(*_EVENT_TIME_KEY, "last.*")
    )


def _build_versions(states: DataFrame) -> DataFrame:
    states, window = SlicedWindow.by_sample(
        ["campaign_id"], ["updated_at"], states
    ).shuffled(states)
    record = F.struct(*CAMPAIGN_COLUMNS[1:])
    with_previous = window.annotate(
        states,
        previous=over_preceding(F.max, F.struct("updated_at", record.alias("record"))),
    )
    versions = with_previous.filter(~record.eqNullSafe(F.col("previous.record")))
    versions = window.annotate(
        versions,
        earlier=over_preceding(F.sum, F.lit(1)),
        valid_to=over_following(F.min, "updated_at"),
    )
    return _select_version_columns(versions.withColumn("version", F.col("earlier") + 1))


def _select_version_columns(versions: DataFrame) -> DataFrame:
    validity_columns = [
        "updated_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    ]
    return versions.selectExpr(
        *CAMPAIGN_COLUMNS, "bigint(version) AS version", "update_id", *validity_columns
    )


def _diff_versions(old_versions: DataFrame, new_versions: DataFrame) -> DataFrame:
    """Return added and changed versions, plus delete markers for stored versions that no longer exist."""
    candidates, added = Sieve.of_stored(old_versions.select(*_VERSION_KEY)).split(
        new_versions
    )
    before, after = (
        df.select(*_VERSION_KEY, F.struct("*").alias(name))
        for name, df in (("was", old_versions), ("now", candidates))
    )
    diff = before.join(after, list(_VERSION_KEY), "full").filter("NOT was <=> now")
    changes = diff.withColumns(
        {
            "row": F.coalesce("now", "was"),
            DELETED: F.isnull("now"),
            ADDED: F.isnull("was"),
        }
    )
    added = added.withColumns({DELETED: F.lit(False), ADDED: F.lit(True)})
    return changes.select("row.*", DELETED, ADDED).unionByName(added)
