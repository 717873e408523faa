"""Building the star schema, carrying changes into it, and refreshing the whole warehouse from delivered files."""

import logging
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.operators import star
from adtally.operators.constraints import verify_keys
from adtally.plans import loads
from adtally.plans.views import REPORTING_VIEWS
from adtally.scaling.concurrency import run_concurrently
from adtally.scaling.joins import Lookup
from adtally.sources.incremental import DELETED, semi_join_filter
from adtally.sources.landing import fingerprint_folder
from adtally.sources.scratch import checkpoint_rows
from adtally.sources.store import Tables
from adtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _dimension_lookups(warehouse: Warehouse, tables: Tables) -> dict[str, Lookup]:
    table_names = [dimension.table for dimension in star.NAME_DIMENSIONS]
    lookup_tasks = {
        name: partial(Lookup.of_stored, warehouse.read(tables[name]))
        for name in table_names
    }
    return run_concurrently(warehouse.spark, lookup_tasks)


def _materialize_members(campaigns: DataFrame) -> DataFrame:
    """Checkpoint the dimension members to avoid recomputing them, since ID assignment reads its input twice."""
    return checkpoint_rows(star.collect_dimension_members(campaigns))


def write_star(
    campaigns: DataFrame, warehouse: Warehouse, used: DataFrame | None = None
) -> Tables:
    """Write new versions of the five dimension tables and the fact table that references them.

    Pass the campaigns' dimension members as ``used`` if they have already been computed.
    """
    members = checkpoint_rows(
        star.assign_member_ids(
            _materialize_members(campaigns) if used is None else used
        )
    )
    dimensions = {
        dim.table: star.select_name_dimension(members, dim)
        for dim in star.NAME_DIMENSIONS
    }
    large_companies = star.large_companies(
        star.select_name_dimension(members, star.COMPANY_DIMENSION, "num_campaigns")
    )
    derived_tables = {
        star.DATE_DIMENSION: star.build_date_dimension(members),
        star.LARGE_COMPANIES: large_companies,
    }
    tables = warehouse.write_all(dimensions | derived_tables)
    facts = star.fact_table(campaigns, _dimension_lookups(warehouse, tables))
    return tables | {
        star.FACT: warehouse.write(star.FACT, facts, partition_by=[star.FACT_MONTH])
    }


def _extend_dimensions(campaigns: DataFrame, warehouse: Warehouse) -> Tables:
    """Append the campaigns' new names and dates to the dimensions, preserving existing members and their IDs."""
    members = _materialize_members(campaigns)
    existing = {
        name: warehouse.read(warehouse.published(name))
        for name in (*star.STAR_KEYS, star.LARGE_COMPANIES)
    }
    new_members = checkpoint_rows(star.find_new_members(members, existing))
    added = {
        dim.table: star.select_name_dimension(new_members, dim)
        for dim in star.NAME_DIMENSIONS
    }
    added[star.DATE_DIMENSION] = star.build_date_dimension(members).join(
        existing[star.DATE_DIMENSION], "date_id", "left_anti"
    )
    tables = run_concurrently(
        warehouse.spark,
        {name: partial(warehouse.append, name, added[name]) for name in added},
    )

    company_dim = star.COMPANY_DIMENSION
    counts = members.filter(F.col("dimension") == company_dim.table).withColumnRenamed(
        "member_name", company_dim.name
    )
    counts = counts.join(warehouse.read(tables[company_dim.table]), company_dim.name)
    counts = existing[star.LARGE_COMPANIES].union(
        counts.select(company_dim.id, company_dim.name, "num_campaigns")
    )
    return tables | warehouse.write_all(
        {star.LARGE_COMPANIES: star.large_companies(counts)}
    )


def publish_changes(changes: loads.CampaignChanges, warehouse: Warehouse) -> None:
    """Upsert changed campaigns into the star schema, validate keys, and publish all tables in one release.

    Only the affected fact rows are written and validated. If one of a campaign's dimension names becomes null,
    its fact row is deleted.
    """
    tables = _extend_dimensions(changes.rows, warehouse)
    excluded = changes.rows.filter(~star.is_fact())
    facts = star.fact_table(
        changes.rows, _dimension_lookups(warehouse, tables)
    ).withColumn(DELETED, F.lit(False))
    facts = facts.unionByName(
        excluded.select("campaign_id", F.lit(True).alias(DELETED)),
        allowMissingColumns=True,
    )
    tables[star.FACT] = warehouse.merge(star.FACT, facts, ["campaign_id"])

    changed_filter = semi_join_filter(changes.rows, ["campaign_id"])
    star_dfs = {
        name: warehouse.read(tables[name])
        for name in star.STAR_KEYS
        if name != star.FACT
    }
    star_dfs[star.FACT] = warehouse.read_changed(tables[star.FACT], changed_filter)
    prev_excluded = warehouse.read(
        warehouse.published(loads.CAMPAIGN_TABLE), changed_filter
    ).filter(~star.is_fact())
    checks = {
        "keys": partial(verify_keys, star_dfs, star.STAR_KEYS),
        "now": excluded.count,
        "before": prev_excluded.count,
    }
    results = run_concurrently(warehouse.spark, checks)
    n_excluded = (
        warehouse.notes["campaigns_without_fact"] + results["now"] - results["before"]
    )
    warehouse.publish(changes.tables | tables, campaigns_without_fact=n_excluded)


def _verify_and_publish(
    tables: Tables, warehouse: Warehouse, n_campaigns: int, n_facts: int
) -> None:
    keys = {
        name: table_keys
        for name, table_keys in (loads.CAMPAIGN_KEYS | star.STAR_KEYS).items()
        if name in tables
    }
    verify_keys({name: warehouse.read(tables[name]) for name in keys}, keys)
    n_excluded = n_campaigns - n_facts
    log.info(
        "a missing name kept %d of %d campaigns out of the fact table",
        n_excluded,
        n_campaigns,
    )
    warehouse.publish(tables, REPORTING_VIEWS, campaigns_without_fact=n_excluded)


def build_star_schema(campaigns: DataFrame, warehouse: Warehouse) -> None:
    """Replace the dimensions, fact table and reporting views in one release, after validating all keys.

    The number of campaigns excluded for a null dimension name is logged and stored in the
    ``campaigns_without_fact`` note.
    """
    members = _materialize_members(campaigns)
    n_campaigns, n_facts = star.count_campaigns_and_facts(members).first()
    _verify_and_publish(
        write_star(campaigns, warehouse, members), warehouse, n_campaigns, n_facts
    )


def read_facts_with_names(warehouse: Warehouse) -> DataFrame:
    """Read the published fact table and join the dimensions to resolve IDs to names."""
    facts = warehouse.table(star.FACT).drop(star.FACT_MONTH)
    return star.join_dimensions(facts, _dimension_lookups(warehouse, warehouse.tables))


def count_relation_rows(warehouse: Warehouse, names: Iterable[str]) -> DataFrame:
    """Return the row count of each given table or view."""
    counts = [
        warehouse.table(name).selectExpr(
            f"'{name}' AS relation_name", "count(1) AS n_rows"
        )
        for name in names
    ]
    return reduce(DataFrame.union, counts)


def refresh_warehouse(
    spark: SparkSession, source_folder: str, location: str, database: str | None = None
) -> DataFrame:
    """Rebuild staging, the campaign table, the star schema and the views from CSV files, and return row counts.

    Readers see the previous release until the new one is fully written and validated. If interrupted, a rerun on
    the same files resumes after the last completed stage.
    """
    warehouse = Warehouse(spark, location, database)
    fingerprint = fingerprint_folder(spark, source_folder)
    tables = warehouse.resume(
        "staging", fingerprint, partial(loads.write_staging, source_folder, warehouse)
    )
    staged = warehouse.read(tables[loads.STAGING])
    tables |= warehouse.resume(
        "campaigns", fingerprint, partial(loads.write_campaigns, staged, warehouse)
    )
    campaigns = warehouse.read(tables[loads.CAMPAIGN_TABLE])
    tables |= warehouse.resume(
        "star", fingerprint, partial(write_star, campaigns, warehouse)
    )
    _verify_and_publish(
        tables, warehouse, campaigns.count(), warehouse.read(tables[star.FACT]).count()
    )
    return count_relation_rows(
        warehouse,
        [loads.STAGING, loads.CAMPAIGN_TABLE, *star.STAR_KEYS, *REPORTING_VIEWS],
    )
