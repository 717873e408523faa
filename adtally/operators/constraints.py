"""Key and domain constraint checks. Parquet does not enforce constraints, so these queries return the violations."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adtally.functions.parsing import parse_campaign_column
from adtally.scaling.joins import Lookup, join_lookup
from adtally.schemas import CAMPAIGN_COLUMNS, LABEL_WIDTHS

# Campaign columns that the fact table replaces with foreign keys to dimension tables.
DIMENSION_COLUMNS = (
    "company",
    "channel_used",
    "campaign_type",
    "location",
    "campaign_date",
)


class ConstraintError(Exception):
    """Raised when stored rows violate a key constraint."""


class TableKeys(NamedTuple):
    """Key constraints of a table. ``foreign`` maps a column to the table whose primary key it references."""

    primary: str
    unique: Sequence[str] = ()
    foreign: Mapping[str, str] = {}


def primary_key_violations(df: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Return null or duplicate key values with their row counts."""
    counts = df.groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.filter(F.col(key).isNull() | (F.col("n_rows") > 1))


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicate values of ``column`` with their row counts, ignoring nulls."""
    return primary_key_violations(df.filter(F.col(column).isNotNull()), column)


def foreign_key_violations(
    updates: DataFrame, campaigns: DataFrame, columns: Sequence[str] = DIMENSION_COLUMNS
) -> DataFrame:
    """Return each update's non-null values that are missing from ``campaigns``, and therefore from the dimensions.

    The anti join runs on distinct values. Only the few missing values are joined back to the updates.
    """

    def unpivot_values(df: DataFrame, *id_columns: str) -> DataFrame:
        string_columns = [F.col(name).cast("string").alias(name) for name in columns]
        return df.unpivot(
            list(id_columns), string_columns, "foreign_key", "missing_value"
        ).filter(F.col("missing_value").isNotNull())

    join_keys = ["foreign_key", "missing_value"]
    missing = Lookup.of_query(
        unpivot_values(updates)
        .distinct()
        .join(unpivot_values(campaigns).distinct(), join_keys, "left_anti")
    )
    update_values = unpivot_values(updates, "update_id", "campaign_id")
    if not missing.fits_broadcast:
        # Salting cannot spread duplicates of the same update across partitions, so deduplicate before the shuffle.
        update_values = update_values.distinct()
    return join_lookup(
        update_values, missing, join_keys, "left_semi", spread_by=["update_id"]
    ).distinct()


def domain_violations(raw_df: DataFrame) -> DataFrame:
    """Count the values that are too long or invalid for their declared type in each string column of a raw batch."""

    def violates_domain(name: str) -> Column:
        if name in LABEL_WIDTHS:
            return F.length(name) > LABEL_WIDTHS[name]
        return F.col(name).isNotNull() & parse_campaign_column(name).isNull()

    string_columns = [
        name for name in CAMPAIGN_COLUMNS if (name, "string") in raw_df.dtypes
    ]
    counts = raw_df.agg(
        *[F.count_if(violates_domain(name)).alias(name) for name in string_columns]
    )
    return counts.unpivot([], string_columns, "column_name", "n_violations")


def key_violations(
    tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]
) -> DataFrame:
    """Return ``key_column, value, problem`` for every primary, unique and foreign key violation.

    Each table is scanned once, and a single aggregation counts each value's occurrences as a primary or unique key.
    There is no join, so a heavily skewed foreign key adds no cost.
    """
    key_columns = [
        f"{name}.{column}"
        for name, table_keys in keys.items()
        for column in (table_keys.primary, *table_keys.unique)
    ]

    def unpivot_keys(name: str) -> DataFrame:
        """Unpivot a table's key values. Integers go in ``number``, as casting ids to strings would dominate the cost."""
        primary, unique, foreign = keys[name]
        key_specs = [(f"{name}.{column}", column, 1) for column in (primary, *unique)]
        key_specs += [
            (f"{target}.{keys[target].primary}", column, 0)
            for column, target in foreign.items()
        ]
        stack_args = []
        for key_column, column, is_definition in key_specs:
            is_integral = isinstance(tables[name].schema[column].dataType, IntegralType)
            value_expr = (
                f"bigint(`{column}`), NULL"
                if is_integral
                else f"NULL, string(`{column}`)"
            )
            stack_args.append(
                f"{key_columns.index(key_column)}, {value_expr}, {is_definition}"
            )
        key_values = tables[name].selectExpr(
            f"stack({len(key_specs)}, {', '.join(stack_args)}) AS (key, number, text, defines)"
        )
        return key_values.filter(
            f"number IS NOT NULL OR text IS NOT NULL OR key = {key_columns.index(f'{name}.{primary}')}"
        )

    all_key_values = reduce(DataFrame.union, map(unpivot_keys, keys))
    counts = all_key_values.groupBy("key", "number", "text").agg(
        F.sum("defines").alias("n")
    )
    violations = counts.filter("n <> 1 OR (number IS NULL AND text IS NULL)")
    return violations.withColumn(
        "value", F.expr("coalesce(string(number), text)")
    ).select(
        F.get(F.lit(key_columns), "key").alias("key_column"),
        "value",
        F.expr(
            "CASE WHEN value IS NULL THEN 'null' WHEN n > 1 THEN 'repeated' ELSE 'missing' END AS problem"
        ),
    )


def verify_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, TableKeys]) -> None:
    """Raise ``ConstraintError`` with a few examples if any key constraint is violated."""
    if examples := key_violations(tables, keys).orderBy("key_column", "value").take(5):
        raise ConstraintError(
            "; ".join(
                f"{row.key_column} = {row.value} is {row.problem}" for row in examples
            )
        )
