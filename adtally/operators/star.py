"""Star schema with four name dimensions, a date dimension and the campaign fact table."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import features
from adtally.functions.arithmetic import coalesce_zero
from adtally.operators.cleaning import all_not_null
from adtally.operators.constraints import TableKeys
from adtally.scaling.joins import Lookup, join_lookup, join_null_safe
from adtally.scaling.windows import number_distinct
from adtally.schemas import MONEY_TOTAL_TYPE


class Dimension(NamedTuple):
    """A dimension table that maps each distinct value of the campaign column ``source`` to a surrogate key."""

    table: str
    source: str
    id: str
    name: str


COMPANY_DIMENSION = Dimension("dim_company", "company", "company_id", "company_name")
NAME_DIMENSIONS = (
    COMPANY_DIMENSION,
    Dimension("dim_channel", "channel_used", "channel_id", "channel_name"),
    Dimension(
        "dim_campaign_type", "campaign_type", "campaign_type_id", "campaign_type_name"
    ),
    Dimension("dim_location", "location", "location_id", "location_name"),
)
DATE_DIMENSION = "dim_date"
FACT = "fact_campaign_performance"

# Partition column of the fact table: the month as a yyyyMM integer.
FACT_MONTH = "month_id"

# Top companies by campaign count, small enough to broadcast. Any other company has at most 0.1% of all campaigns.
LARGE_COMPANIES = "large_companies"
MAX_LARGE_COMPANIES = 1000

# Fact table columns, in storage order.
FACT_COLUMNS = (
    "campaign_id",
    *[dimension.id for dimension in NAME_DIMENSIONS],
    "date_id",
    "target_audience",
    "customer_segment",
    "language",
    "duration_days",
    "clicks",
    "impressions",
    "conversion_rate",
    "acquisition_cost",
    "roi",
    "engagement_score",
    "ctr",
)

STAR_KEYS = {
    **{
        dimension.table: TableKeys(dimension.id, unique=[dimension.name])
        for dimension in NAME_DIMENSIONS
    },
    DATE_DIMENSION: TableKeys("date_id"),
    FACT: TableKeys(
        "campaign_id",
        foreign={
            **{dimension.id: dimension.table for dimension in NAME_DIMENSIONS},
            "date_id": DATE_DIMENSION,
        },
    ),
}

# Full English names. Spark's built-in name functions abbreviate, and date_format depends on the session time zone.
MONTH_NAMES = "January February March April May June July August September October November December".split()
WEEKDAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def is_fact() -> Column:
    """Return whether all four dimension names are non-null, which a fact row needs to resolve its foreign keys."""
    return all_not_null([dimension.source for dimension in NAME_DIMENSIONS])


def collect_dimension_members(campaigns: DataFrame) -> DataFrame:
    """Return the distinct ``member_name`` or ``campaign_date`` values of each ``dimension`` in a single scan.

    ``num_campaigns`` counts each member's campaigns, and ``num_facts`` counts those with all four dimension names.
    """
    stack_rows = [
        f"'{dimension.table}', {dimension.source}, NULL"
        for dimension in NAME_DIMENSIONS
    ]
    stack_rows.append(f"'{DATE_DIMENSION}', NULL, campaign_date")
    stacked = campaigns.select(
        F.expr(f"stack({len(stack_rows)}, {', '.join(stack_rows)})"), is_fact()
    )
    member_columns = ["dimension", "member_name", "campaign_date"]
    grouped = stacked.toDF(*member_columns, "is_fact").groupBy(*member_columns)
    return grouped.agg(
        F.count("*").alias("num_campaigns"), F.count_if("is_fact").alias("num_facts")
    )


def count_campaigns_and_facts(members: DataFrame) -> DataFrame:
    """Return the total campaign and fact counts from the output of ``collect_dimension_members``.

    Each dimension counts every campaign once, so summing over one dimension is enough.
    """
    date_members = members.filter(F.col("dimension") == DATE_DIMENSION)
    return date_members.agg(
        *[
            coalesce_zero(F.sum(name)).alias(name)
            for name in ("num_campaigns", "num_facts")
        ]
    )


def assign_member_ids(members: DataFrame) -> DataFrame:
    """Add the surrogate key ``member_id``, starting at 1 in each dimension."""
    return number_distinct(members, ["dimension"], "member_name", "member_id")


def build_name_members(campaigns: DataFrame) -> DataFrame:
    """Build the members of all four name dimensions in a single scan, including null. IDs start at 1 per dimension."""
    name_members = collect_dimension_members(campaigns).filter(
        F.col("dimension") != DATE_DIMENSION
    )
    return assign_member_ids(name_members).select(
        "dimension", "member_id", "member_name"
    )


def find_new_members(
    members: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the members missing from each name dimension, with IDs continuing from its current maximum."""
    dimension_dfs = [
        dimensions[dim.table].select(F.lit(dim.table), dim.id, dim.name)
        for dim in NAME_DIMENSIONS
    ]
    existing = reduce(DataFrame.union, dimension_dfs).toDF(
        "dimension", "member_id", "member_name"
    )
    name_members = members.filter(F.col("dimension") != DATE_DIMENSION)
    new_members = join_null_safe(
        name_members, existing, ["dimension", "member_name"], "left_anti"
    )
    max_ids = F.broadcast(
        existing.groupBy("dimension").agg(F.max("member_id").alias("last_id"))
    )
    numbered = assign_member_ids(new_members).join(max_ids, "dimension", "left")
    return numbered.select(
        "dimension",
        (F.col("member_id") + coalesce_zero("last_id")).alias("member_id"),
        "member_name",
    )


def large_companies(company_counts: DataFrame) -> DataFrame:
    """Return the top companies by campaign count from (ID, name, count) rows. A company may have several input rows."""
    grouped = company_counts.toDF("company_id", "company_name", "n").groupBy(
        "company_id", "company_name"
    )
    totals = grouped.agg(F.sum("n").alias("num_campaigns"))
    return totals.orderBy(F.desc("num_campaigns"), "company_id").limit(
        MAX_LARGE_COMPANIES
    )


def select_name_dimension(
    members: DataFrame, dimension: Dimension, *extra_columns: str
) -> DataFrame:
    """Select one dimension from the output of ``build_name_members``, using that dimension's column names."""
    filtered = members.filter(F.col("dimension") == dimension.table)
    return filtered.select(
        F.col("member_id").alias(dimension.id),
        F.col("member_name").alias(dimension.name),
        *extra_columns,
    )


def build_date_dimension(campaigns: DataFrame) -> DataFrame:
    """Build one row per campaign start date, with its date parts and English month and weekday names."""
    dates = (
        campaigns.select(F.col("campaign_date").alias("date_id"))
        .filter(F.col("date_id").isNotNull())
        .distinct()
    )
    return dates.select(
        "date_id",
        F.year("date_id").alias("year_num"),
        F.month("date_id").alias("month_num"),
        F.get(F.lit(MONTH_NAMES), F.month("date_id") - 1).alias("month_name"),
        F.dayofmonth("date_id").alias("day_num"),
        F.get(F.lit(WEEKDAY_NAMES), F.weekday("date_id")).alias("weekday_name"),
    )


def fact_table(campaigns: DataFrame, dimensions: Mapping[str, Lookup]) -> DataFrame:
    """Build the fact table from the campaigns that have all four dimension names.

    Names are replaced with surrogate keys, and duration and click-through rate are added.
    """
    derived_columns = {
        "date_id": F.col("campaign_date"),
        "duration_days": features.duration_days(),
        "ctr": features.ctr().try_cast("decimal(6,2)"),
        FACT_MONTH: F.year("campaign_date") * 100 + F.month("campaign_date"),
    }
    column_renames = {dimension.source: dimension.name for dimension in NAME_DIMENSIONS}
    facts = (
        campaigns.filter(is_fact())
        .withColumns(derived_columns)
        .withColumnsRenamed(column_renames)
    )
    return join_dimensions(facts, dimensions).select(*FACT_COLUMNS, FACT_MONTH)


def join_dimensions(facts: DataFrame, dimensions: Mapping[str, Lookup]) -> DataFrame:
    """Join the four name dimensions, looking up the name if ``facts`` has the ID column and the ID otherwise."""
    joined = facts
    for dimension in NAME_DIMENSIONS:
        join_key = dimension.id if dimension.id in facts.columns else dimension.name
        joined = join_lookup(
            joined,
            dimensions[dimension.table],
            [join_key],
            spread_by=["campaign_id"],
            population=facts,
        )
    return joined


def find_new_companies(companies: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the advertisers missing from the company dimension, with IDs continuing from its current maximum."""
    advertisers = campaigns.select(F.col("company").alias("company_name")).filter(
        F.col("company").isNotNull()
    )
    new_companies = advertisers.distinct().join(
        companies.select("company_name").distinct(), "company_name", "left_anti"
    )
    max_id = companies.agg(coalesce_zero(F.max("company_id"))).scalar()
    numbered = number_distinct(new_companies, [], "company_name", "number")
    return numbered.select(
        (F.col("number") + max_id).alias("company_id"), "company_name"
    )


def reconciliation(campaigns: DataFrame) -> DataFrame:
    """Report per channel the campaigns and spend included in and excluded from the fact table, plus undated facts."""

    def sum_cost_if(condition: Column) -> Column:
        return coalesce_zero(F.sum(F.when(condition, F.col("acquisition_cost")))).cast(
            MONEY_TOTAL_TYPE
        )

    is_included = is_fact()
    return campaigns.groupBy("channel_used").agg(
        F.count("*").alias("flat_campaigns"),
        F.count_if(is_included).alias("fact_campaigns"),
        F.count_if(~is_included).alias("lost_campaigns"),
        F.count_if(is_included & F.col("campaign_date").isNull()).alias(
            "undated_facts"
        ),
        sum_cost_if(F.lit(True)).alias("flat_cost"),
        sum_cost_if(is_included).alias("fact_cost"),
        sum_cost_if(~is_included).alias("lost_cost"),
    )
