"""Clean raw string records and cast them to the campaign schema.

There are two cleaning policies. The *required* policy feeds the campaign table: it requires an id, a cost and an ROI,
and deduplicates by id. The *complete* policy is for exploratory analysis: it requires a value in every column, and
removes only exact duplicates.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions import measures
from adtally.functions.evaluation import evaluate_once
from adtally.functions.parsing import (
    DATE_FORMATS,
    parse_campaign_column,
    parse_date_formats,
)
from adtally.operators.totals import totals_by
from adtally.scaling.joins import Lookup, join_lookup
from adtally.schemas import CAMPAIGN_COLUMNS, REQUIRED_COLUMNS
from adtally.sources.scratch import checkpoint_rows

_REASON_NAMES = {"campaign_id": "id", "acquisition_cost": "cost", "roi": "roi"}


def _parse_if_string(raw_df: DataFrame, name: str) -> Column:
    return (
        parse_campaign_column(name)
        if (name, "string") in raw_df.dtypes
        else F.col(name)
    )


def cast_campaign_columns(raw_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Cast the 16 campaign columns to their declared types and append ``extra_columns``. Only strings are cast."""
    typed_df = raw_df.select(
        *[_parse_if_string(raw_df, name).alias(name) for name in CAMPAIGN_COLUMNS],
        *extra_columns,
    )
    return typed_df.select(evaluate_once(F.struct("*")).alias("typed")).select(
        "typed.*"
    )


def all_not_null(columns: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return a predicate that all ``columns`` are non-null. Unlike ``dropna``, it is pushed down to Parquet scans."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def drop_missing_required(df: DataFrame) -> DataFrame:
    """Drop rows with a null id, cost or ROI."""
    return df.filter(all_not_null())


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN in any column."""
    return df.dropna(how="any")


def row_sort_key(columns: Sequence[str]) -> Column:
    """Build a struct sort key that compares ``columns`` left to right, nulls last. Fields keep their column names."""
    return F.struct(
        *[
            field
            for name in columns
            for field in (F.isnull(name).alias(f"no_{name}"), F.col(name))
        ]
    )


def deduplicate_by_key(df: DataFrame, key: str = "campaign_id") -> DataFrame:
    """Keep the row that sorts first by the non-key columns for each key, so the result is independent of input order.

    Partial aggregation means each task shuffles one row per key, even if a placeholder id covers a third of the rows.
    """
    value_columns = [name for name in df.columns if name != key]
    min_per_key = df.groupBy(key).agg(F.min(row_sort_key(value_columns)).alias("least"))
    return min_per_key.select(
        *[name if name == key else f"least.{name}" for name in df.columns]
    )


def clean_required(raw_df: DataFrame) -> DataFrame:
    """Apply the required policy. Rows are cast and filtered first, so an invalid duplicate never replaces a valid row."""
    return deduplicate_by_key(drop_missing_required(cast_campaign_columns(raw_df)))


def clean_complete(raw_df: DataFrame) -> DataFrame:
    """Apply the complete policy. The result may contain duplicate ids."""
    return drop_incomplete(cast_campaign_columns(raw_df)).distinct()


def compare_policies(raw_df: DataFrame) -> DataFrame:
    """Return the summary metrics and dropped row count of a raw batch under each cleaning policy."""
    input_count = raw_df.agg(F.count("*")).scalar()

    def summarize_policy(policy: str, cleaned_df: DataFrame) -> DataFrame:
        return totals_by(cleaned_df).select(
            F.lit(policy).alias("policy"),
            F.col("num_campaigns").alias("n_rows"),
            (input_count - F.col("num_campaigns")).alias("n_dropped"),
            "total_clicks",
            "total_impressions",
            "total_acquisition_cost",
            measures.mean_roi(),
        )

    return summarize_policy("required", clean_required(raw_df)).unionByName(
        summarize_policy("complete", clean_complete(raw_df))
    )


def parse_mixed_dates(
    raw_df: DataFrame, formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Return each row's raw date string and the date parsed from it using one of ``formats``."""
    raw_date = F.col("campaign_date")
    return raw_df.select(
        "campaign_id",
        raw_date.alias("raw_date"),
        parse_date_formats(raw_date, formats).alias("parsed_date"),
    )


def _rejection_reason(raw_df: DataFrame) -> Column:
    checks = [
        F.when(F.col(name).isNull(), f"missing_{suffix}").when(
            _parse_if_string(raw_df, name).isNull(), f"bad_{suffix}"
        )
        for name, suffix in _REASON_NAMES.items()
    ]
    return F.coalesce(*checks)


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows with a missing or unparseable id, cost or ROI, with the first matching ``reason``."""
    return raw_df.withColumn("reason", _rejection_reason(raw_df)).filter(
        F.col("reason").isNotNull()
    )


def find_duplicate_rows(raw_df: DataFrame) -> DataFrame:
    """Return the valid raw rows that deduplication by id removes, with ``reason`` set to ``duplicate_id``.

    If the duplicate ids are few enough to broadcast, the input is first filtered to those ids. Exact duplicates can
    only be distinguished by a generated row id, which is checkpointed so that both uses see the same values.
    """
    valid_df = raw_df.filter(_rejection_reason(raw_df).isNull()).withColumn(
        "_id", _parse_if_string(raw_df, "campaign_id")
    )
    duplicate_ids = Lookup.of_query(
        valid_df.groupBy("_id").count().filter(F.col("count") > 1).select("_id")
    )
    candidates = (
        join_lookup(valid_df, duplicate_ids, ["_id"], "left_semi")
        if duplicate_ids.fits_broadcast
        else valid_df
    )
    indexed_df = checkpoint_rows(
        candidates.withColumn("_serial", F.monotonically_increasing_id())
    )
    retained_row_ids = deduplicate_by_key(
        cast_campaign_columns(indexed_df, "_serial")
    ).select("_serial")
    return indexed_df.join(retained_row_ids, "_serial", "left_anti").select(
        *raw_df.columns, F.lit("duplicate_id").alias("reason")
    )


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return every row rejected by the required policy, with its ``reason``."""
    return find_invalid_rows(raw_df).unionByName(find_duplicate_rows(raw_df))
