"""Exact, linearly interpolated quantiles. The built-in ``percentile`` collects all of a group's values in one task."""

import math
from collections.abc import Collection, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.scaling.windows import SlicedWindow, over_preceding, over_group

QUARTILES = {"p25": Decimal("0.25"), "p50": Decimal("0.5"), "p75": Decimal("0.75")}

HISTOGRAM_BINS = 8192

# A column name and a zero-based position in its sorted values.
ColumnPosition = tuple[str, int]


def group_quantiles(
    df: DataFrame,
    window: SlicedWindow,
    weight: str = "1",
    quantiles: Mapping[str, Decimal] = QUARTILES,
) -> DataFrame:
    """Return one row per ``window`` group, with ``n_values`` and the quantiles of the first ordering column.

    That column must not be null. ``weight`` is a SQL expression for the number of values each row represents.
    """

    def value_at(position: str) -> str:
        return f"max(if({position} - _below BETWEEN 0 AND {weight} - 1, `{window.order[0]}`, NULL))"

    def interpolate_quantile(name: str) -> Column:
        position = f"(n_values - 1) * {quantiles[name]}BD"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return F.expr(f"{lower} + ({upper} - {lower}) * ({position} % 1) AS {name}")

    ranked_df = window.annotate(
        df,
        _below=over_preceding(F.sum, F.expr(weight)),
        n_values=over_group(F.sum, F.expr(weight)),
    )
    return ranked_df.groupBy(*window.keys, "n_values").agg(
        *map(interpolate_quantile, quantiles)
    )


class ValueRange(NamedTuple):
    """A range of ``size`` consecutive sorted column values from ``low`` to ``high``, starting at position ``first``."""

    column: str
    low: float
    high: float
    size: int
    first: int = 0

    def value_at(self, position: int) -> float | None:
        """Return the value at a position within the range, or None if the bounds alone do not determine it."""
        if position == self.first or self.low == self.high:
            return self.low
        return self.high if position == self.first + self.size - 1 else None


def column_quantiles(
    df: DataFrame,
    ranges: Sequence[ValueRange],
    quantiles: Mapping[str, Decimal] = QUARTILES,
    num_bins: int = HISTOGRAM_BINS,
) -> dict[str, dict[str, float]]:
    """Compute quantiles over entire columns of finite doubles, given the full value range of each column."""
    positions = [
        (bounds, name, (bounds.size - 1) * q)
        for bounds in ranges
        for name, q in quantiles.items()
    ]
    search_ranges = {
        (bounds.column, i): bounds
        for bounds, _, pos in positions
        for i in (math.floor(pos), math.ceil(pos))
    }
    values = _find_order_statistics(df, search_ranges, num_bins)

    result: dict[str, dict[str, float]] = {bounds.column: {} for bounds in ranges}
    for bounds, name, pos in positions:
        lower = values[bounds.column, math.floor(pos)]
        upper = values[bounds.column, math.ceil(pos)]
        result[bounds.column][name] = lower + (upper - lower) * float(pos % 1)
    return result


def _find_order_statistics(
    df: DataFrame, ranges: Mapping[ColumnPosition, ValueRange], num_bins: int
) -> dict[ColumnPosition, float]:
    """Find the value at each sorted position, given a range that contains it.

    The data is never sorted, and only counts are shuffled. Each scan builds a histogram of every unresolved range,
    then narrows the range to the bin containing the position. Three scans resolve 500 billion evenly spaced values.
    """
    ranges = dict(ranges)
    while unresolved := [
        (column, pos)
        for (column, pos), bounds in ranges.items()
        if bounds.value_at(pos) is None
    ]:
        histograms = _compute_histograms(
            df, {ranges[key] for key in unresolved}, num_bins
        )
        for column, pos in unresolved:
            bounds = ranges[column, pos]
            ranges[column, pos] = _find_bin(pos, bounds, histograms[bounds])
    return {
        (column, pos): bounds.value_at(pos) for (column, pos), bounds in ranges.items()
    }


def _compute_histograms(
    df: DataFrame, ranges: Collection[ValueRange], num_bins: int
) -> dict[ValueRange, pd.DataFrame]:
    """Return each range's non-empty bins (at most ``num_bins + 1``) in order, with ``size``, ``low`` and ``high``."""
    offsets = {bounds: i * (num_bins + 1) for i, bounds in enumerate(sorted(ranges))}
    cases: dict[str, str] = {}
    for bounds, offset in offsets.items():
        value, low, high = (
            f"`{bounds.column}`",
            f"({bounds.low!r}D)",
            f"({bounds.high!r}D)",
        )
        bin_expr = f"{offset} + int(({value} - {low}) / ({high} - {low}) * {num_bins})"
        cases[value] = (
            f"{cases.get(value, '')} WHEN {value} >= {low} AND {value} <= {high} THEN {bin_expr}"
        )
    stack_args = ", ".join(f"CASE{case} END, {value}" for value, case in cases.items())
    binned_df = df.selectExpr(
        f"stack({len(cases)}, {stack_args}) AS (bin, value)"
    ).where("bin IS NOT NULL")
    stats_df = (
        binned_df.groupBy("bin")
        .agg(F.count("*"), F.min("value"), F.max("value"))
        .toDF("bin", "size", "low", "high")
    )
    stats_pdf = stats_df.toArrow().to_pandas().set_index("bin").sort_index()
    return {
        bounds: stats_pdf.loc[offset : offset + num_bins]
        for bounds, offset in offsets.items()
    }


def _find_bin(position: int, bounds: ValueRange, histogram: pd.DataFrame) -> ValueRange:
    end_positions = bounds.first + histogram["size"].to_numpy().cumsum()
    index = np.searchsorted(end_positions, position, side="right")
    low, high, size = (
        histogram[name].iloc[index].item() for name in ("low", "high", "size")
    )
    return ValueRange(bounds.column, low, high, size, int(end_positions[index]) - size)
