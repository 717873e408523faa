"""Flat analysis and exploration jobs. Each publishes all its outputs as one release, replacing the previous run's."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import (
    breakdowns,
    cleaning,
    correlation,
    distribution,
    features,
    profiling,
    rankings,
    trends,
)
from adtally.operators.totals import SharedTotals
from adtally.plans.loads import (
    CAMPAIGN_TABLE,
    CLEANED_EXPORT,
    STAGING,
    skipped_files,
    write_staging,
)
from adtally.schemas import CAMPAIGN_COLUMNS
from adtally.sources import zip_archives
from adtally.sources.store import Tables, TableStore

# Flat analysis reports that need only pre-aggregated totals, and the grouping keys for those totals.
TOTALS_REPORTS = (
    breakdowns.headline_figures,
    breakdowns.kpi_overall,
    breakdowns.channel_performance,
    breakdowns.campaign_type_performance,
    breakdowns.campaign_type_share,
    breakdowns.campaign_type_roi_rank,
    breakdowns.roi_by_cost_bucket,
    breakdowns.segment_performance,
    breakdowns.location_performance,
    breakdowns.audience_performance,
    breakdowns.language_performance,
    breakdowns.engagement_by_channel,
    breakdowns.engagement_by_campaign_type,
    breakdowns.engagement_distribution,
    trends.monthly_trend,
    trends.monthly_running_clicks,
    trends.monthly_roi_change,
)
TOTALS_KEYS = (
    *breakdowns.HEADLINE_LABELS,
    "cost_bucket",
    "engagement_score",
    "month_number",
)

# Flat analysis reports that read a few columns directly from the campaign table.
TABLE_REPORTS = (
    profiling.missing_values,
    features.campaign_features,
    rankings.top_campaign_per_channel,
    rankings.top_campaigns_by_roi,
    rankings.top_companies_by_roi,
    correlation.correlation_pairs,
)

RAW_PROFILES = (profiling.column_profile, profiling.duplicate_count)
EXPLORATION_REPORTS = (
    profiling.describe,
    profiling.head,
    trends.period_kpis,
    trends.monthly_clicks,
    breakdowns.channel_summary,
    breakdowns.campaign_type_summary,
    breakdowns.campaign_type_share,
    distribution.roi_cost_points,
    distribution.roi_cost_grid,
    correlation.correlation_matrix,
)


def run_flat_analysis(staged: DataFrame, output_folder: str) -> DataFrame:
    """Clean a staged batch, publish it with its quality checks and all flat reports, and return the headline figures.

    All reports read the same stored version of the table, and the breakdowns and trends share a single scan of it.
    Each report is stored under its function name.
    """
    store = TableStore(staged.sparkSession, output_folder)
    store.publish(_write_flat_analysis(staged, store))
    return store.table("headline_figures")


def run_flat_analysis_of_files(
    spark: SparkSession, csv_folder: str, output_folder: str
) -> DataFrame:
    """Run the flat analysis on CSV files, also publishing ``staging``, ``malformed_lines`` and ``skipped_files``."""
    store = TableStore(spark, output_folder)
    staging_tables = write_staging(csv_folder, store)
    store.publish(
        staging_tables
        | _write_flat_analysis(store.read(staging_tables[STAGING]), store)
    )
    return store.table("headline_figures")


def _write_flat_analysis(staged: DataFrame, store: TableStore) -> Tables:
    campaign_files = store.write(CAMPAIGN_TABLE, cleaning.clean_required(staged))
    campaigns = store.read(campaign_files)
    totals = SharedTotals(campaigns, TOTALS_KEYS)
    reports = {report.__name__: partial(report, campaigns) for report in TABLE_REPORTS}
    reports |= {report.__name__: partial(report, totals) for report in TOTALS_REPORTS}
    return {CAMPAIGN_TABLE: campaign_files, **store.write_all(reports)}


def run_exploration(
    spark: SparkSession, archive_folder: str, output_folder: str
) -> DataFrame:
    """Profile and clean zipped source files, publish the CSV export, summaries and chart data, and return the KPIs.

    The raw and cleaned rows are also stored as Parquet, so the archives are decompressed once and each report reads
    only the columns it needs.
    """
    store = TableStore(spark, output_folder)
    tables = {
        "raw": store.write(
            "raw",
            zip_archives.read_records(spark, archive_folder).select(*CAMPAIGN_COLUMNS),
        )
    }
    raw = store.read(tables["raw"])
    tables["cleaned"] = store.write(
        "cleaned", features.with_ctr(cleaning.clean_complete(raw))
    )
    cleaned = store.read(tables["cleaned"])
    tables[CLEANED_EXPORT] = store.write(CLEANED_EXPORT, cleaned, "csv")

    reports = {
        report.__name__: partial(report, cleaned) for report in EXPLORATION_REPORTS
    }
    reports |= {report.__name__: partial(report, raw) for report in RAW_PROFILES}
    reports["top_campaigns"] = partial(rankings.top_rows_by_column, cleaned, ["roi"])
    reports |= skipped_files(spark, archive_folder, zip_archives.EXTENSIONS)
    store.publish(tables | store.write_all(reports))
    return store.table("period_kpis")
