"""Incremental jobs that apply campaign revisions and new advertisers to stored tables. Every job is idempotent."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.features import month_number, month_number_label
from adtally.operators import revisions, star
from adtally.plans.loads import CAMPAIGN_TABLE, CampaignChanges, write_changes
from adtally.scaling.concurrency import run_concurrently
from adtally.schemas import CAMPAIGN_COLUMNS
from adtally.sources.incremental import DELETED, IncrementalStore, semi_join_filter
from adtally.sources.scratch import checkpoint_rows

COMPANIES = "companies"
SUMMARY = "company_month_summary"
SUMMARY_CHANGES = "summary_changes"
SUMMARISED_REVISIONS = "summarised_revisions"

# Maps revision metadata columns to their names in the campaign table.
_STAMP_COLUMNS = {"updated_at": "last_updated_at", "update_id": "last_update_id"}

_SUMMARY_KEY = ("campaign_month", "company")
_SUMMARY_METRICS = (
    "num_campaigns",
    "total_clicks",
    "total_acquisition_cost",
    "total_roi",
)
_SUMMARY_INPUTS = ("company", "campaign_date", "clicks", "acquisition_cost", "roi")


def write_upserted(updates: DataFrame, store: IncrementalStore) -> CampaignChanges:
    """Upsert the revisions that are newer than the stored campaigns, comparing only IDs and revision metadata."""
    latest = checkpoint_rows(revisions.latest_revisions(updates, CAMPAIGN_COLUMNS[1:]))
    files = store.published(CAMPAIGN_TABLE)
    if _STAMP_COLUMNS["update_id"] in store.read_folder(files).columns:
        existing = store.read(files, semi_join_filter(latest, ["campaign_id"]))
        revision_columns = [
            F.col(stored_name).alias(name)
            for name, stored_name in _STAMP_COLUMNS.items()
        ]
        latest = revisions.filter_newer_revisions(
            latest, existing.select("campaign_id", *revision_columns)
        ).drop("replaced")
    return write_changes(latest.withColumnsRenamed(_STAMP_COLUMNS), store)


def upsert_campaigns(updates: DataFrame, store: IncrementalStore) -> DataFrame:
    """Merge revisions into the stored campaign table, and return it with each row's revision metadata."""
    store.publish(write_upserted(updates, store).tables)
    return store.table(CAMPAIGN_TABLE)


def add_new_companies(campaigns: DataFrame, store: IncrementalStore) -> DataFrame:
    """Append missing advertisers to the company dimension, and return it with the added rows flagged ``is_new``."""
    existing = store.table(COMPANIES)
    store.publish(
        {
            COMPANIES: store.append(
                COMPANIES, star.find_new_companies(existing, campaigns)
            )
        }
    )
    max_existing_id = existing.agg(F.max("company_id")).scalar()
    return store.table(COMPANIES).withColumn(
        "is_new", F.coalesce(F.col("company_id") > max_existing_id, F.lit(True))
    )


def _aggregate_summary(signed_records: DataFrame) -> DataFrame:
    totals = signed_records.groupBy("company", month_number().alias("month")).agg(
        *revisions.delta_aggregates(_SUMMARY_METRICS)
    )
    return totals.select(
        "company",
        month_number_label(F.col("month")).alias("campaign_month"),
        *_SUMMARY_METRICS,
    )


def build_summary(campaigns: DataFrame, store: IncrementalStore) -> DataFrame:
    """Build and publish the campaign summary by company and month, and clear its record of applied revisions."""
    tables = {
        SUMMARY: store.write(
            SUMMARY,
            _aggregate_summary(campaigns.withColumn("sign", F.lit(1))),
            order=_SUMMARY_KEY,
        )
    }
    if SUMMARISED_REVISIONS in store.tables:
        tables |= store.write_all(
            {
                SUMMARISED_REVISIONS: store.table(SUMMARISED_REVISIONS).filter(
                    F.lit(False)
                )
            }
        )
    store.publish(tables)
    return store.table(SUMMARY)


def refresh_summary(
    campaigns: DataFrame, updates: DataFrame, store: IncrementalStore
) -> DataFrame:
    """Incrementally apply revisions to the stored summary of ``campaigns``, and return the changed summary rows.

    Each revised campaign is subtracted from its old group and added to its new one; no other group is read or
    written. Applied revisions are published together with the summary, so none is applied twice.
    """
    latest = checkpoint_rows(revisions.latest_revisions(updates, _SUMMARY_INPUTS))
    filter_affected = semi_join_filter(latest, ["campaign_id"])
    initial_states = revisions.with_null_revision(
        filter_affected(campaigns.select("campaign_id", *_SUMMARY_INPUTS))
    )
    stored_states = initial_states.unionByName(
        store.rows_so_far(SUMMARISED_REVISIONS, latest, filter_affected)
    )
    newer_revisions = checkpoint_rows(
        revisions.filter_newer_revisions(
            latest, revisions.latest_per_campaign(stored_states, _SUMMARY_INPUTS)
        )
    )

    deltas = _aggregate_summary(revisions.to_signed_records(newer_revisions))
    deltas = checkpoint_rows(
        deltas.filter(" OR ".join(f"{name} <> 0" for name in _SUMMARY_METRICS))
    )
    stored_summary = store.read(
        store.published(SUMMARY), semi_join_filter(deltas, _SUMMARY_KEY)
    )
    is_empty = F.col("num_campaigns") == 0
    change_type = (
        F.when(~F.col("was_stored"), "insert")
        .when(is_empty, "delete")
        .otherwise("update")
    )
    changes = revisions.apply_deltas(
        stored_summary, deltas, _SUMMARY_KEY, _SUMMARY_METRICS
    ).select(
        "company", "campaign_month", change_type.alias("change_type"), *_SUMMARY_METRICS
    )
    changelog_files = store.write(SUMMARY_CHANGES, changes)

    changed_rows = (
        store.read(changelog_files).drop("change_type").withColumn(DELETED, is_empty)
    )
    applied_revisions = newer_revisions.drop("replaced")
    merges = {
        SUMMARY: partial(
            store.merge, SUMMARY, changed_rows, _SUMMARY_KEY, _SUMMARY_KEY
        ),
        SUMMARISED_REVISIONS: partial(
            store.merge,
            SUMMARISED_REVISIONS,
            applied_revisions,
            ["campaign_id"],
            ["campaign_id"],
        ),
    }
    store.publish(
        {SUMMARY_CHANGES: changelog_files, **run_concurrently(store.spark, merges)}
    )
    return store.table(SUMMARY_CHANGES)
