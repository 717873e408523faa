"""Queries that ingest and clean source files, plus the two end-to-end analysis pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.parsing import parse_currency
from adtally.operators import cleaning
from adtally.plans import loads, reports
from adtally.queries import sql_parts as sql
from adtally.sources import csv_files, inference
from adtally.sources.landing import land_csv_files, land_files, land_zip_files
from adtally.sources.scratch import new_scratch_path
from adtally.sources.store import TableStore
from adtally.sources.tables import read_table
from adtally.sources.warehouse import Warehouse


def csv_staging_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files by column position into the all-string staging table, quarantining malformed lines."""
    return loads.load_staging(
        land_csv_files(spark, data_dir),
        Warehouse(spark, new_scratch_path(spark, "staging")),
    )


CSV_STAGING_LOAD_SQL = f"SELECT * FROM {sql.CSV_RECORDS}"


def zip_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ZIP archives, matching columns by header name and quarantining corrupt archives and malformed lines."""
    return loads.load_archives(
        land_zip_files(spark, data_dir),
        TableStore(spark, new_scratch_path(spark, "staging")),
    )


def cleaned_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export complete, deduplicated records from the ZIP archives as CSV, with their click-through rate."""
    return loads.export_cleaned(
        land_zip_files(spark, data_dir),
        TableStore(spark, new_scratch_path(spark, "export")),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types to identify files that need cleaning."""
    return inference.infer_column_types(
        csv_files.split_file_bodies(read_table(spark, data_dir, "csv_files"))
    )


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT file_id, number, len(fields) AS width, generate_subscripts(fields, 1) AS ordinal, unnest(fields) AS text
    FROM {sql.CSV_LINES}
), body AS (
    SELECT *, CASE WHEN text NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN') THEN text END AS value
    FROM cells WHERE number > 1
)
SELECT file_id, CAST(ordinal AS INTEGER) AS ordinal, head.text AS column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count({sql.try_parse("value", sql.INTEGER_PATTERN, "BIGINT")}) = count(value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(trim(value, ' '), '{sql.NUMERIC_PATTERN}')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS non_null, count(body.text) - count(value) AS n_missing
FROM (SELECT * FROM cells WHERE number = 1) AS head LEFT JOIN body USING (file_id, width, ordinal)
GROUP BY file_id, ordinal, head.text
"""


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV files by header into one table, with inferred types and missing-value tokens as null."""
    return inference.read_inferred(
        csv_files.split_file_bodies(read_table(spark, data_dir, "csv_files"))
    ).table


def mixed_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV files with different schemas into one typed table, quarantining nonconforming data."""
    landing_dir = land_files(
        read_table(spark, data_dir, "mixed_csv_files"),
        "body",
        new_scratch_path(spark, "landing"),
        "csv",
    )
    return loads.load_inferred(
        landing_dir, TableStore(spark, new_scratch_path(spark, "staging"))
    )


def campaign_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, filter and deduplicate the staged rows, and write them to the campaign table."""
    staged = read_table(spark, data_dir, "campaign_staging")
    return loads.load_campaigns(
        staged, Warehouse(spark, new_scratch_path(spark, "campaigns"))
    )


CAMPAIGN_TABLE_LOAD_SQL = f"SELECT * FROM {sql.cleaned_subquery('campaign_staging')}"


def staging_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the staged rows rejected by the campaign load, and count them by ID and reason."""
    staged = read_table(spark, data_dir, "campaign_staging")
    rejected = loads.quarantine_rejected(
        staged, TableStore(spark, new_scratch_path(spark, "quarantine"))
    )
    return rejected.groupBy("campaign_id", "reason").agg(F.count("*").alias("n_rows"))


STAGING_QUARANTINE_SQL = f"""
SELECT campaign_id, reason, count(*) - CAST(reason = 'duplicate_id' AS BIGINT) AS n_rows
FROM (
    SELECT campaign_id,
           CASE WHEN campaign_id IS NULL THEN 'missing_id'
                WHEN acquisition_cost IS NULL THEN 'missing_cost'
                WHEN {sql.PARSE_EXPRESSIONS["acquisition_cost"]} IS NULL THEN 'bad_cost'
                WHEN roi IS NULL THEN 'missing_roi'
                WHEN {sql.PARSE_EXPRESSIONS["roi"]} IS NULL THEN 'bad_roi'
                ELSE 'duplicate_id' END AS reason
    FROM campaign_staging
)
GROUP BY campaign_id, reason HAVING n_rows > 0
"""


def cleaning_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the headline KPIs of the staged data under the two cleaning policies."""
    return cleaning.compare_policies(read_table(spark, data_dir, "campaign_staging"))


_POLICY_FIGURES = f"""
    count(*) AS n_rows, (SELECT count(*) FROM campaign_staging) - count(*) AS n_dropped,
    {sql.TOTAL_CLICKS}, {sql.TOTAL_IMPRESSIONS}, {sql.TOTAL_COST}, avg(roi) AS mean_roi"""

CLEANING_POLICY_COMPARISON_SQL = f"""
SELECT 'required' AS policy, {_POLICY_FIGURES} FROM {sql.cleaned_subquery("campaign_staging")}
UNION ALL
SELECT 'complete', {_POLICY_FIGURES}
FROM (SELECT DISTINCT * FROM {sql.typed_subquery("campaign_staging")} WHERE COLUMNS(*) IS NOT NULL)
"""


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format date strings in the staging table."""
    return cleaning.parse_mixed_dates(read_table(spark, data_dir, "campaign_staging"))


PARSE_MIXED_DATES_SQL = """
SELECT campaign_id, campaign_date AS raw_date,
       CASE WHEN NOT contains(text, '0000') THEN CAST(CASE regexp_replace(text, '[0-9]', '9', 'g')
           WHEN '9999-99-99' THEN try_strptime(text, '%Y-%m-%d')
           WHEN '99/99/9999' THEN try_strptime(text, '%m/%d/%Y')
           WHEN '99.99.9999' THEN try_strptime(text, '%d.%m.%Y')
           WHEN '9999/99/99' THEN try_strptime(text, '%Y/%m/%d') END AS DATE) END AS parsed_date
FROM (SELECT *, trim(campaign_date, ' ') AS text FROM campaign_staging)
"""


def clean_parse_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged cost strings as dollar amounts, returning both the raw and parsed values."""
    raw_cost = F.col("acquisition_cost")
    staged = read_table(spark, data_dir, "campaign_staging")
    return staged.select(
        "campaign_id",
        raw_cost.alias("raw_cost"),
        parse_currency(raw_cost).alias("parsed_cost"),
    )


CLEAN_PARSE_CURRENCY_SQL = f"""
SELECT campaign_id, acquisition_cost AS raw_cost, {sql.PARSE_EXPRESSIONS["acquisition_cost"]} AS parsed_cost FROM campaign_staging
"""


def clean_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the staged rows."""
    return read_table(spark, data_dir, "campaign_staging").distinct()


CLEAN_DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM campaign_staging"


def clean_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the staged columns to their target types and drop rows with any missing or malformed value."""
    return cleaning.drop_incomplete(
        cleaning.cast_campaign_columns(read_table(spark, data_dir, "campaign_staging"))
    )


CLEAN_DROP_NULLS_SQL = f"SELECT * FROM {sql.typed_subquery('campaign_staging')} WHERE COLUMNS(*) IS NOT NULL"


def flat_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flat-table analysis on the staged data, write the reports, and return the headline KPIs."""
    return reports.run_flat_analysis(
        read_table(spark, data_dir, "campaign_staging"),
        new_scratch_path(spark, "reports"),
    )


_HEADLINE = f"{sql.NUM_CAMPAIGNS}, {sql.TOTAL_CLICKS}, {sql.TOTAL_IMPRESSIONS}, {sql.TOTAL_COST}, {sql.AVG_ROI}"

FLAT_REPORT_RUN_SQL = f"""
WITH kept AS {sql.cleaned_subquery("campaign_staging")}
SELECT 'overall' AS report, CAST(NULL AS VARCHAR) AS label, {_HEADLINE} FROM kept
UNION ALL
SELECT report, label, {_HEADLINE}
FROM kept UNPIVOT INCLUDE NULLS (
    label FOR report IN (channel_used, campaign_type, customer_segment, location, target_audience, language)
)
GROUP BY report, label
"""


def exploration_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exploratory analysis on the ZIP archives, write profiles and chart data, and return KPIs by period."""
    return reports.run_exploration(
        spark, land_zip_files(spark, data_dir), new_scratch_path(spark, "exploration")
    )
