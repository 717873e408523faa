"""Range filters that enable page skipping in sorted Parquet files through predicate pushdown.

A join cannot skip the pages irrelevant to a batch, because only comparisons with literals are pushed down to
Parquet statistics and page indexes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.sql_text import sql_literal

MAX_RANGES = 128

_NUM_BINS = 4096
# Order-preserving numeric conversions by data type, used to compare the sizes of gaps between ranges.
_ORDINAL_EXPRESSIONS = {
    "date": "unix_date({})",
    "string": "conv(rpad(hex({}), 16, '0'), 16, 10)",
}


def build_range_filter(
    column: str, ranges_df: DataFrame, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate matching numeric, date or string values of ``column`` within any range in ``ranges_df``.

    The two columns of ``ranges_df`` are the inclusive lower and upper bounds. The predicate contains at most
    ``max_ranges`` ranges. Beyond that, ranges are merged across the smallest gaps, so false positives are possible.
    """
    dtype = ranges_df.dtypes[0][1]
    ordinal_sql = f"double({_ORDINAL_EXPRESSIONS.get(dtype, '{}')})"
    ranges_df = ranges_df.toDF("low", "high").filter("low <= high")
    ranges_df = ranges_df.selectExpr(
        "*",
        f"{ordinal_sql.format('low')} AS start",
        f"{ordinal_sql.format('high')} AS end",
    )
    min_start, max_start = ranges_df.agg(F.min("start"), F.max("start")).first()
    if min_start is None:
        return F.lit(False)

    binned = ranges_df.groupBy(
        F.floor(
            (F.col("start") - min_start) / (max_start - min_start or 1) * _NUM_BINS
        ).alias("bin")
    )
    bins = sorted(
        binned.agg(F.min("low"), F.max("high"), F.min("start"), F.max("end")).collect()
    )
    gaps, max_end = [], bins[0][4]
    for index, (_, _, _, start, end) in enumerate(bins):
        if start > max_end:
            gaps.append((start - max_end, index))
        max_end = max(max_end, end)
    split_indices = sorted(
        index for _, index in sorted(gaps, reverse=True)[: max_ranges - 1]
    )

    def build_predicate(bounds: list[int]) -> str:
        """Build the SQL predicate as a binary search, so each row needs few comparisons even with many ranges."""
        if len(bounds) == 2:
            low = bins[bounds[0]][1]
            high = max(row[2] for row in bins[bounds[0] : bounds[1]])
            return f"`{column}` >= {sql_literal(low, dtype)} AND `{column}` <= {sql_literal(high, dtype)}"
        middle = len(bounds) // 2
        pivot = sql_literal(bins[bounds[middle]][1], dtype)
        left_sql = build_predicate(bounds[: middle + 1])
        right_sql = build_predicate(bounds[middle:])
        return f"(`{column}` < {pivot} AND {left_sql} OR `{column}` >= {pivot} AND {right_sql})"

    return F.expr(build_predicate([0, *split_indices, len(bins)]))
