"""Data profiling: row previews, column types, missing values, duplicates and summary statistics."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType

from adtally.functions.arithmetic import coalesce_zero
from adtally.scaling.quantiles import QUARTILES, ValueRange, column_quantiles
from adtally.scaling.top import top_k_rows

# Maps each post-load check to the column whose nulls it counts.
LOAD_CHECKS = {
    "missing_company": "company",
    "missing_campaign_type": "campaign_type",
    "missing_cost": "acquisition_cost",
    "missing_roi": "roi",
    "missing_clicks": "clicks",
    "missing_impressions": "impressions",
}

_SUMMARY_AGGREGATES = {
    "n_values": "count",
    "mean": "avg",
    "std": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
}
_SUMMARY_SCHEMA = pa.schema(
    {"column_name": pa.string(), "n_values": pa.int64()}
    | dict.fromkeys(["mean", "std", "min_value", *QUARTILES, "max_value"], pa.float64())
)


def head(rows: DataFrame, n: int = 5, key: str = "campaign_id") -> DataFrame:
    """Return the ``n`` rows with the smallest ``key``, since a distributed table has no inherent row order."""
    return top_k_rows(rows, key, n, descending=False)


def column_profile(rows: DataFrame) -> DataFrame:
    """Return each column's position, type and missing count (null or NaN), plus the table shape, in a single scan."""
    count_exprs = [
        (
            f"count(nanvl(`{name}`, NULL))"
            if dtype in ("float", "double")
            else f"count(`{name}`)"
        )
        for name, dtype in rows.dtypes
    ]
    counts = rows.selectExpr(
        "count(1) AS n_rows", f"array({', '.join(count_exprs)}) AS present"
    )
    return counts.select(
        "n_rows", F.posexplode("present").alias("index", "non_null")
    ).select(
        (F.col("index") + 1).alias("ordinal"),
        F.get(F.lit(rows.columns), "index").alias("column_name"),
        F.get(F.lit([dtype for _, dtype in rows.dtypes]), "index").alias("dtype"),
        "non_null",
        (F.col("n_rows") - F.col("non_null")).alias("n_missing"),
        "n_rows",
        F.lit(len(rows.columns)).alias("n_columns"),
    )


def missing_values(
    rows: DataFrame, checks: Mapping[str, str] = LOAD_CHECKS
) -> DataFrame:
    """Return one row with the row count and each checked column's null count (null for an empty table)."""
    null_counts = [
        F.sum(F.isnull(column).cast("int")).alias(check)
        for check, column in checks.items()
    ]
    return rows.agg(F.count("*").alias("total_rows"), *null_counts)


def duplicate_count(rows: DataFrame) -> DataFrame:
    """Return one row with the row count and the number of exact duplicates, excluding first occurrences."""
    row_counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    n_rows = coalesce_zero(F.sum("_copies"))
    return row_counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_duplicates")
    )


def _cast_to_doubles(rows: DataFrame) -> DataFrame:
    """Select the numeric and date columns as doubles, replacing non-finite values with null."""
    cast_exprs = []
    for field in rows.schema:
        name = f"`{field.name}`"
        if isinstance(field.dataType, DoubleType | FloatType):
            cast_exprs.append(
                f"if(abs({name}) < double('inf'), double({name}), NULL) AS {name}"
            )
        elif isinstance(field.dataType, NumericType):
            cast_exprs.append(f"double({name}) AS {name}")
        elif isinstance(field.dataType, DateType):
            cast_exprs.append(f"double(unix_date({name})) AS {name}")
    return rows.selectExpr(*cast_exprs)


def describe(rows: DataFrame) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per numeric or date column (in epoch days)."""
    numeric_df = _cast_to_doubles(rows)
    agg_template = ", ".join(
        f"{function}(`{{0}}`) AS {alias}"
        for alias, function in _SUMMARY_AGGREGATES.items()
    )
    column_stats = numeric_df.selectExpr(
        *[
            f"struct({agg_template.format(name)}) AS `{name}`"
            for name in numeric_df.columns
        ]
    )
    column_stats = column_stats.first().asDict()
    ranges = [
        ValueRange(name, stats.min_value, stats.max_value, stats.n_values)
        for name, stats in column_stats.items()
        if stats.n_values
    ]
    quartiles = column_quantiles(numeric_df, ranges)
    summary = [
        {"column_name": name, **stats.asDict(), **quartiles.get(name, {})}
        for name, stats in column_stats.items()
    ]
    return rows.sparkSession.createDataFrame(
        pa.Table.from_pylist(summary, _SUMMARY_SCHEMA)
    )
