"""Data profiling queries and checks for key and column domain constraints."""

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import constraints, features, profiling
from adtally.queries import sql_parts as sql
from adtally.schemas import CAMPAIGN_COLUMNS, LABEL_WIDTHS
from adtally.sources.tables import read_table


def profile_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the five campaigns with the smallest IDs."""
    return profiling.head(read_table(spark, data_dir, "campaigns"))


PROFILE_HEAD_SQL = "SELECT * FROM campaigns ORDER BY campaign_id LIMIT 5"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table's shape and each column's position, data type and null count."""
    return profiling.column_profile(read_table(spark, data_dir, "campaign_staging"))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""SELECT {ordinal} AS ordinal, '{name}' AS column_name,
               replace(lower(typeof(min({name}))), 'varchar', 'string') AS dtype, count({name}) AS non_null,
               count(*) - count({name}) AS n_missing, count(*) AS n_rows, 16 AS n_columns
        FROM campaign_staging""" for ordinal, name in enumerate(CAMPAIGN_COLUMNS, 1)
)


def profile_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign row count and the null counts for six core columns."""
    return profiling.missing_values(read_table(spark, data_dir, "campaigns"))


PROFILE_MISSING_VALUES_SQL = f"""
SELECT count(*) AS total_rows,
       {", ".join(f"nullif(count(*), 0) - count({name}) AS {check}" for check, name in profiling.LOAD_CHECKS.items())}
FROM campaigns
"""


def profile_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the staging table."""
    return profiling.duplicate_count(read_table(spark, data_dir, "campaign_staging"))


PROFILE_DUPLICATE_COUNT_SQL = """
SELECT count(*) AS n_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM campaign_staging)) AS n_duplicates
FROM campaign_staging
"""


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for the numeric columns, date and click-through rate."""
    return profiling.describe(
        features.with_ctr(read_table(spark, data_dir, "campaigns"))
    )


PROFILE_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(x) AS n_values, avg(x) AS mean, stddev_samp(x) AS std,
               min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
               quantile_cont(x, 0.75) AS p75, max(x) AS max_value
        FROM (SELECT CAST({value} AS DOUBLE) AS x FROM campaigns)"""
    for name, value in {
        **{name: name for name in sql.PARSE_EXPRESSIONS},
        "campaign_date": "campaign_date - DATE '1970-01-01'",
        "ctr": sql.CTR,
    }.items()
)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate campaign IDs in the staging table."""
    return constraints.primary_key_violations(
        read_table(spark, data_dir, "campaign_staging")
    )


CHECK_PRIMARY_KEY_SQL = """
SELECT campaign_id, count(*) AS n_rows FROM campaign_staging
GROUP BY campaign_id HAVING n_rows > 1 OR campaign_id IS NULL
"""


def check_unique_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names in the company dimension."""
    return constraints.unique_violations(
        read_table(spark, data_dir, "companies"), "company_name"
    )


CHECK_UNIQUE_NAMES_SQL = """
SELECT company_name, count(*) AS n_rows FROM companies GROUP BY company_name HAVING count(company_name) > 1
"""


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that reference a name or date missing from the current campaigns' dimensions."""
    updates = read_table(spark, data_dir, "campaign_updates")
    campaigns = read_table(spark, data_dir, "campaigns")
    return constraints.foreign_key_violations(updates, campaigns)


CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"""SELECT update_id, campaign_id, '{name}' AS foreign_key, CAST({name} AS VARCHAR) AS missing_value
        FROM campaign_updates ANTI JOIN campaigns USING ({name}) WHERE {name} IS NOT NULL"""
    for name in constraints.DIMENSION_COLUMNS
)


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that exceed their maximum length or cannot be cast to their declared type."""
    return constraints.domain_violations(
        read_table(spark, data_dir, "campaign_staging")
    )


_BREAKS_DOMAIN = {
    **{
        name: f"{name} IS NOT NULL AND {value} IS NULL"
        for name, value in sql.PARSE_EXPRESSIONS.items()
    },
    **{name: f"length({name}) > {width}" for name, width in LABEL_WIDTHS.items()},
}
CHECK_COLUMN_DOMAINS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) AS n_violations FROM campaign_staging WHERE {_BREAKS_DOMAIN[name]}"
    for name in CAMPAIGN_COLUMNS[1:]
)
