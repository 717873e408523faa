"""Queries for the star schema, its reporting views and incremental table maintenance."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import star
from adtally.plans import history, loads, maintenance, star_schema
from adtally.queries import sql_parts as sql
from adtally.sources.incremental import IncrementalStore
from adtally.sources.landing import land_csv_files
from adtally.sources.scratch import new_scratch_path
from adtally.sources.tables import read_table
from adtally.sources.warehouse import Warehouse


def _build_star_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "star"))
    star_schema.build_star_schema(read_table(spark, data_dir, "campaigns"), warehouse)
    return warehouse


def name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of the company, channel, campaign type and location dimensions with surrogate keys."""
    return star.build_name_members(read_table(spark, data_dir, "campaigns"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from campaign start dates."""
    return star.build_date_dimension(read_table(spark, data_dir, "campaigns"))


DIM_DATE_SQL = """
SELECT date_id, CAST(parts[1] AS INTEGER) AS year_num, CAST(parts[2] AS INTEGER) AS month_num, parts[3] AS month_name,
       CAST(parts[4] AS INTEGER) AS day_num, parts[5] AS weekday_name
FROM (
    SELECT DISTINCT campaign_date AS date_id, string_split(strftime(campaign_date, '%Y %m %B %d %A'), ' ') AS parts
    FROM campaigns WHERE campaign_date IS NOT NULL
)
"""


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and write the star schema, then return the fact rows with their dimension names."""
    return star_schema.read_facts_with_names(_build_star_warehouse(spark, data_dir))


def vw_channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the reporting view of channel totals."""
    return _build_star_warehouse(spark, data_dir).table("vw_channel_performance")


VW_CHANNEL_PERFORMANCE_SQL = f"""
SELECT channel_used AS channel_name, {sql.TOTAL_CLICKS}, {sql.TOTAL_IMPRESSIONS}, {sql.AVG_ROI}, {sql.AVG_CONVERSION}
FROM campaigns WHERE {sql.HAS_NAMES} GROUP BY 1
"""


def vw_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the reporting view of monthly clicks and ROI."""
    return _build_star_warehouse(spark, data_dir).table("vw_monthly_trend")


VW_MONTHLY_TREND_SQL = f"""
SELECT CAST(year(campaign_date) AS INTEGER) AS year_num, CAST(month(campaign_date) AS INTEGER) AS month_num,
       monthname(campaign_date) AS month_name,
       {sql.total("clicks")} AS monthly_clicks, {sql.mean("roi")} AS monthly_avg_roi
FROM campaigns WHERE {sql.HAS_NAMES} AND campaign_date IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""


def vw_top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read the reporting view of all fact rows with their dimension names, ordered by descending ROI."""
    return _build_star_warehouse(spark, data_dir).table("vw_top_campaigns")


VW_TOP_CAMPAIGNS_SQL = f"""
SELECT campaign_id, company AS company_name, campaign_type AS campaign_type_name, channel_used AS channel_name,
       roi, clicks, acquisition_cost
FROM campaigns WHERE {sql.HAS_NAMES} ORDER BY roi DESC, campaign_id
"""


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh of every table and view from the source CSV files and return their row counts."""
    return star_schema.refresh_warehouse(
        spark, land_csv_files(spark, data_dir), new_scratch_path(spark, "warehouse")
    )


WAREHOUSE_REFRESH_SQL = f"""
WITH staged AS {sql.CSV_RECORDS}, kept AS {sql.cleaned_subquery("staged")}, facts AS (SELECT * FROM kept WHERE {sql.HAS_NAMES})
SELECT 'staging' AS relation_name, count(*) AS n_rows FROM staged
UNION ALL SELECT 'campaigns', count(*) FROM kept
UNION ALL SELECT 'dim_company', count(DISTINCT [company]) FROM kept
UNION ALL SELECT 'dim_channel', count(DISTINCT [channel_used]) FROM kept
UNION ALL SELECT 'dim_campaign_type', count(DISTINCT [campaign_type]) FROM kept
UNION ALL SELECT 'dim_location', count(DISTINCT [location]) FROM kept
UNION ALL SELECT 'dim_date', count(DISTINCT campaign_date) FROM kept
UNION ALL SELECT 'fact_campaign_performance', count(*) FROM facts
UNION ALL SELECT 'vw_top_campaigns', count(*) FROM facts
UNION ALL SELECT 'vw_channel_performance', count(DISTINCT channel_used) FROM facts
UNION ALL SELECT 'vw_monthly_trend', count(DISTINCT {sql.MONTH}) FROM facts
"""


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the views with the flat reports by showing the campaigns and spend excluded from the star schema."""
    return star.reconciliation(read_table(spark, data_dir, "campaigns"))


STAR_RECONCILIATION_SQL = f"""
SELECT channel_used, count(*) AS flat_campaigns, count(*) FILTER ({sql.HAS_NAMES}) AS fact_campaigns,
       flat_campaigns - fact_campaigns AS lost_campaigns,
       count(*) FILTER ({sql.HAS_NAMES} AND campaign_date IS NULL) AS undated_facts,
       {sql.money("sum(acquisition_cost)")} AS flat_cost,
       {sql.money(f"sum(if({sql.HAS_NAMES}, acquisition_cost, 0))")} AS fact_cost,
       {sql.money("flat_cost - fact_cost")} AS lost_cost
FROM campaigns GROUP BY 1
"""


def append_new_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append cleaned staging rows to a stored copy of the campaign table, preserving primary key uniqueness."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "campaigns"))
    warehouse.replace(loads.CAMPAIGN_TABLE, read_table(spark, data_dir, "campaigns"))
    return loads.append_campaigns(
        read_table(spark, data_dir, "campaign_staging"), warehouse
    )


APPEND_NEW_CAMPAIGNS_SQL = f"""
SELECT * FROM campaigns
UNION ALL SELECT * FROM {sql.cleaned_subquery("campaign_staging")} ANTI JOIN campaigns USING (campaign_id)
"""


def campaign_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest update for each campaign into a stored copy of the campaign table."""
    store = IncrementalStore(spark, new_scratch_path(spark, "campaigns"))
    store.replace(loads.CAMPAIGN_TABLE, read_table(spark, data_dir, "campaigns"))
    return maintenance.upsert_campaigns(
        read_table(spark, data_dir, "campaign_updates"), store
    ).drop("last_updated_at")


CAMPAIGN_UPSERT_SQL = f"""
SELECT {sql.COLUMNS}, update_id AS last_update_id FROM {sql.LATEST_UPDATES}
UNION ALL SELECT *, NULL FROM campaigns ANTI JOIN {sql.LATEST_UPDATES} USING (campaign_id)
"""


def star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load updates into a stored star schema and return the fact rows with their dimension names."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "star"))
    campaigns = warehouse.replace(
        loads.CAMPAIGN_TABLE, read_table(spark, data_dir, "campaigns")
    )
    star_schema.build_star_schema(campaigns, warehouse)
    changes = maintenance.write_upserted(
        read_table(spark, data_dir, "campaign_updates"), warehouse
    )
    star_schema.publish_changes(changes, warehouse)

    changed_df = warehouse.read_changed(warehouse.published(loads.CAMPAIGN_TABLE))
    update_ids_df = changed_df.select("campaign_id", "last_update_id").dropna()
    return (
        star_schema.read_facts_with_names(warehouse)
        .drop("duration_days", "ctr")
        .join(update_ids_df, "campaign_id", "left")
    )


def campaign_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 campaign history, with a validity interval per version for point-in-time reporting."""
    store = IncrementalStore(spark, new_scratch_path(spark, "history"))
    history.initialize_history(read_table(spark, data_dir, "campaigns"), store)
    return history.merge_history(read_table(spark, data_dir, "campaign_updates"), store)


CAMPAIGN_VERSION_HISTORY_SQL = f"""
WITH states AS (
    SELECT {sql.COLUMNS}, update_id, updated_at FROM campaign_updates WHERE {sql.HAS_REQUIRED}
    QUALIFY row_number() OVER (PARTITION BY campaign_id, updated_at ORDER BY update_id DESC) = 1
    UNION ALL SELECT *, NULL, NULL FROM campaigns
), opening AS (
    SELECT * FROM (SELECT *, struct_pack({sql.COLUMNS}) AS record FROM states)
    QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY campaign_id ORDER BY updated_at NULLS FIRST)
)
SELECT {sql.COLUMNS}, row_number() OVER timeline AS version, update_id, updated_at AS valid_from,
       lead(updated_at) OVER timeline AS valid_to, valid_to IS NULL AS is_current
FROM opening WINDOW timeline AS (PARTITION BY campaign_id ORDER BY updated_at NULLS FIRST)
"""


def company_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new advertisers into a stored copy of the company dimension, preserving existing surrogate keys."""
    store = IncrementalStore(spark, new_scratch_path(spark, "companies"))
    store.replace(maintenance.COMPANIES, read_table(spark, data_dir, "companies"))
    return maintenance.add_new_companies(
        read_table(spark, data_dir, "campaigns"), store
    )


def summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a company-by-month summary, apply the updates incrementally and return the changed rows."""
    campaigns = read_table(spark, data_dir, "campaigns")
    store = IncrementalStore(spark, new_scratch_path(spark, "summary"))
    maintenance.build_summary(campaigns, store)
    return maintenance.refresh_summary(
        campaigns, read_table(spark, data_dir, "campaign_updates"), store
    )


def _summary_sql(campaigns: str) -> str:
    return f"""
    SELECT struct_pack(company, campaign_month := {sql.MONTH}) AS cell,
           struct_pack(n := count(*), clicks := coalesce(sum(clicks), 0),
                       cost := sum(acquisition_cost), roi := sum(roi)) AS sums
    FROM {campaigns} GROUP BY 1"""


SUMMARY_INCREMENTAL_REFRESH_SQL = f"""
SELECT cell.company, cell.campaign_month,
       CASE WHEN was.sums IS NULL THEN 'insert' WHEN rebuilt.sums IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       coalesce(rebuilt.sums.n, 0) AS num_campaigns, CAST(coalesce(rebuilt.sums.clicks, 0) AS BIGINT) AS total_clicks,
       {sql.money("coalesce(rebuilt.sums.cost, 0)")} AS total_acquisition_cost,
       CAST(coalesce(rebuilt.sums.roi, 0) AS DECIMAL(18, 4)) AS total_roi
FROM ({_summary_sql("campaigns")}) AS was FULL JOIN ({_summary_sql(f"({CAMPAIGN_UPSERT_SQL})")}) AS rebuilt USING (cell)
WHERE was.sums IS DISTINCT FROM rebuilt.sums
"""
