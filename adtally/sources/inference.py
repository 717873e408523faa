"""Read CSV files of unknown schema, taking column names from the header and inferring types from the values.

Spark's ``inferSchema`` produces one schema for a whole folder, and a single ``NA`` makes a column a string.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.csv_text import (
    has_field_count,
    find_header_indexes,
    split_fields,
    unquote,
    extract_field_values,
)
from adtally.functions.evaluation import evaluate_once
from adtally.functions.parsing import is_numeral, missing_to_null, parse_integer
from adtally.scaling.joins import Lookup, join_lookup
from adtally.sources.scratch import checkpoint_rows

# Ordered from narrowest to widest. A column gets the widest type required by any of its values.
INFERRED_TYPES = ("bigint", "double", "string")

MAX_COLUMNS = 2000


class InferredReadResult(NamedTuple):
    """Typed records in ``table``, and rejected lines in ``set_aside`` as ``file_id, line, reason``."""

    table: DataFrame
    set_aside: DataFrame


def _type_index(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the value, or null for a null value."""
    return (
        F.when(parse_integer(value, "bigint").isNotNull(), 0)
        .when(is_numeral(value), 1)
        .when(value.isNotNull(), 2)
    )


def _with_fields(lines_df: DataFrame) -> DataFrame:
    non_empty_df = lines_df.filter(F.col("line") != "")
    return non_empty_df.select("*", evaluate_once(split_fields("line")).alias("fields"))


def _header_fields(lines_df: DataFrame) -> DataFrame:
    """Return statistics per file and header field. Lines are matched to their header by grouping on field count."""
    cells_df = _with_fields(lines_df).select(
        "file_id",
        "is_header",
        F.size("fields").alias("n_fields"),
        F.posexplode("fields").alias("index", "field"),
    )
    text = unquote(F.col("field"))
    cells_df = cells_df.withColumns(
        {
            "name": F.when(F.col("is_header"), text),
            "value": F.when(~F.col("is_header"), missing_to_null(text)),
        }
    )
    column_key = ["file_id", "n_fields", "index"]
    stats_df = cells_df.groupBy(*column_key, "name").agg(
        F.max(_type_index(F.col("value"))).alias("type_index"),
        F.count("value").alias("non_null"),
        F.count_if(~F.col("is_header")).alias("n_lines"),
    )
    column_window = Window.partitionBy(*column_key)
    merged_df = stats_df.withColumns(
        {
            name: F.max(name).over(column_window)
            for name in ("type_index", "non_null", "n_lines")
        }
    )
    return merged_df.filter(F.col("name").isNotNull())


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count missing values for each file and header field."""
    return _header_fields(lines_df).select(
        "file_id",
        (F.col("index") + 1).alias("ordinal"),
        F.col("name").alias("column_name"),
        F.coalesce(
            F.get(F.lit(list(INFERRED_TYPES)), "type_index"), F.lit("string")
        ).alias("inferred_type"),
        "non_null",
        (F.col("n_lines") - F.col("non_null")).alias("n_missing"),
    )


def read_inferred(
    lines_df: DataFrame,
    columns: Sequence[str] | None = None,
    max_columns: int = MAX_COLUMNS,
) -> InferredReadResult:
    """Read all files into one table with ``file_id`` and a column per header name, inferring types across all files.

    Files may reorder or omit columns. Names are matched ignoring case and surrounding spaces, and are returned in
    lowercase. Duplicate names in a header get a numeric suffix, as in ``roi_2``, and empty names become ``unnamed``.

    The table contains the given ``columns``, by default the ``max_columns`` most common ones. A file with any other
    column is rejected entirely to avoid silent data loss, as is one whose first line has malformed quoting or, unless
    ``columns`` is given, a number. Repeated headers and lines with a different field count are also rejected.
    """
    headers_df = checkpoint_rows(
        _parse_headers(lines_df, numbers_are_names=columns is not None)
    )
    if columns is None:
        labels = _most_common_labels(headers_df, max_columns)
    else:
        labels = (
            lines_df.sparkSession.range(1)
            .select(_column_labels(F.lit(list(columns))))
            .first()[0]
        )

    has_extra_columns = F.size(F.array_except("labels", F.lit(labels))) > 0
    header_error = F.when(~F.col("readable"), "no_header").when(
        has_extra_columns, "other_columns"
    )
    layouts = headers_df.select(
        "file_id",
        "digest",
        F.size("labels"),
        find_header_indexes("labels", labels),
        header_error,
    )
    layouts = Lookup.of_query(
        layouts.toDF("file_id", "digest", "width", "places", "problem")
    )

    body_df = lines_df.filter("NOT is_header AND trim(line) <> ''")
    body_df = _with_fields(
        join_lookup(body_df, layouts, ["file_id"], "left", spread_by=["line"])
    )
    reject_reason = F.coalesce(
        F.when(F.col("width").isNull(), "no_header").otherwise(F.col("problem")),
        F.when(~has_field_count(F.col("fields"), F.col("width")), "malformed"),
        F.when(_hash_fields("fields") == F.col("digest"), "repeated_header"),
    )
    body_df = body_df.select("*", evaluate_once(reject_reason).alias("reason"))
    valid_df = body_df.filter("reason IS NULL").withColumn(
        "values", evaluate_once(extract_field_values("fields", "places"))
    )

    cells_df = valid_df.select(F.posexplode("values").alias("index", "value")).filter(
        "value IS NOT NULL"
    )
    type_indexes = dict(
        cells_df.groupBy("index").agg(F.max(_type_index(F.col("value")))).collect()
    )
    typed_columns = [
        F.col("values")[index]
        .cast(INFERRED_TYPES[type_indexes.get(index, -1)])
        .alias(name)
        for index, name in enumerate(_unique_column_names(labels))
    ]
    rejected_df = body_df.filter("reason IS NOT NULL").select(
        "file_id", "line", "reason"
    )
    return InferredReadResult(valid_df.select("file_id", *typed_columns), rejected_df)


def _parse_headers(lines_df: DataFrame, numbers_are_names: bool) -> DataFrame:
    names = F.transform("fields", unquote)
    is_valid = has_field_count(F.col("fields"), F.size("fields")) & (
        ~F.exists(names, is_numeral) | F.lit(numbers_are_names)
    )
    header_columns = {
        "labels": _column_labels(F.col("names")),
        "digest": _hash_fields("fields"),
        "readable": is_valid,
    }
    headers_df = _with_fields(lines_df.filter("is_header")).select(
        "*", evaluate_once(names).alias("names")
    )
    return headers_df.withColumns(header_columns).select("file_id", *header_columns)


def _column_labels(names: Column) -> Column:
    """Build a unique ``<occurrence number>:<normalized name>`` label for each header column."""

    def normalize(name: Column) -> Column:
        return F.lower(F.trim(name))

    def build_label(name: Column, index: Column) -> Column:
        occurrences = F.filter(
            F.slice(names, 1, index + 1),
            lambda other: normalize(other) == normalize(name),
        )
        return F.concat_ws(":", F.size(occurrences), normalize(name))

    return F.transform(names, build_label)


def _hash_fields(fields_column: str) -> Column:
    return F.xxhash64(F.transform(fields_column, unquote))


def _most_common_labels(headers_df: DataFrame, limit: int) -> list[str]:
    """Return the ``limit`` most common labels across files, ordered by average header position."""
    positions_df = headers_df.filter("readable").select(
        F.posexplode("labels").alias("place", "label")
    )
    stats_df = positions_df.groupBy("label").agg(
        F.count("*").alias("n_files"), F.avg("place").alias("place")
    )
    top_rows = stats_df.orderBy(F.desc("n_files"), "label").take(limit)
    return [label for _, label in sorted((row.place, row.label) for row in top_rows)]


def _unique_column_names(labels: Sequence[str]) -> list[str]:
    """Return a unique column name for each label. First occurrences take priority, so they keep their names."""
    names_by_label: dict[str, str] = {}
    for label in sorted(labels):
        base_name = name = label.partition(":")[2] or "unnamed"
        suffix = 1
        while name == "file_id" or name in names_by_label.values():
            suffix += 1
            name = f"{base_name}_{suffix}"
        names_by_label[label] = name
    return [names_by_label[label] for label in labels]
