"""Skew-resistant window aggregates over groups of any size.

``Window.partitionBy(key)`` sorts each group in one task. This module splits a group into consecutive slices, windows
each slice independently, and merges in the other slices' contributions from a table of per-slice aggregates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero
from adtally.scaling.joins import Lookup, join_lookup, join_null_safe
from adtally.scaling.sampling import SplitPoints, find_split_points

SLICE_COLUMN = "_slice"
NUMBERING_SLICES = 4096

_IS_SPLIT_COLUMN = "_is_cut"
_COMBINERS = {
    F.sum: lambda left, right: coalesce_zero(left) + coalesce_zero(right),
    F.max: F.greatest,
    F.min: F.least,
}

Aggregate = Callable[[Column | str], Column]


class WindowAggregate(NamedTuple):
    """``F.sum``, ``F.max`` or ``F.min`` of a value over a window frame within the current row's group."""

    aggregate: Aggregate
    value: Column | str
    rows: Literal["earlier", "later", "all"]

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = Window.partitionBy(*keys)
        if self.rows != "all":
            # Reverse the sort order for following rows, because an unbounded following frame takes quadratic time.
            direction = F.asc if self.rows == "earlier" else F.desc
            window = window.orderBy(*map(direction, order)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate(self.value).over(window)


def over_preceding(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the group's strictly preceding rows. An empty frame gives 0 for sum and null for min or max."""
    return WindowAggregate(aggregate, value, "earlier")


def over_following(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the group's strictly following rows. An empty frame gives 0 for sum and null for min or max."""
    return WindowAggregate(aggregate, value, "later")


def over_group(aggregate: Aggregate, value: Column | str) -> WindowAggregate:
    """Aggregate over the whole group."""
    return WindowAggregate(aggregate, value, "all")


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` and sorted ascending by ``order``, which must be unique within each group."""

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None = None
    cuts: SplitPoints | None = None

    @classmethod
    def by_value(
        cls, keys: Sequence[str], order: Sequence[str], slice_number: Column
    ) -> "SlicedWindow":
        """Slice by an expression that is non-decreasing in ``order``.

        For distinct values of a fixed-point column, ``floor(value / width)`` guarantees a bounded slice size.
        """
        return cls(keys, order, slice_number=slice_number)

    @classmethod
    def by_sample(
        cls,
        keys: Sequence[str],
        order: Sequence[str],
        population_df: DataFrame,
        slices: int | None = None,
    ) -> "SlicedWindow":
        """Slice only the keys that are skewed in ``population_df``, regardless of their distribution over ``order``."""
        return cls(
            keys, order, cuts=find_split_points(population_df, keys, order, slices)
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice number to each row. All rows of an unsplit group are in slice 0."""
        if SLICE_COLUMN in df.columns:
            return df
        if self.cuts is None:
            return df.withColumn(
                SLICE_COLUMN,
                F.lit(0) if self.slice_number is None else self.slice_number,
            )

        df = join_null_safe(df, F.broadcast(self.cuts.points), self.keys, "left")
        sort_key = f"struct({', '.join(self.order)})"
        df = df.selectExpr(
            "*",
            f"_cuts IS NOT NULL AS {_IS_SPLIT_COLUMN}",
            f"{sort_key} AS _at",
            f"0 AS {SLICE_COLUMN}",
        )
        # Binary search over the key's split points, unrolled so that it stays in generated code.
        for bit in reversed(range(self.cuts.most_per_key.bit_length())):
            step = 1 << bit
            df = df.withColumn(
                SLICE_COLUMN,
                F.expr(
                    f"{SLICE_COLUMN} + if(get(_cuts, {SLICE_COLUMN} + {step - 1}) <= _at, {step}, 0)"
                ),
            )
        return df.drop("_cuts", "_at")

    def shuffled(self, df: DataFrame) -> tuple[DataFrame, "SlicedWindow"]:
        """Repartition wide rows by slice once for several ``annotate`` calls, and return them with the window to use.

        If left to ``annotate``, the shuffle would also include the values being aggregated.
        """
        # With the flag in the keys, Spark filters to the split groups before the shuffle when aggregating their slices.
        window = (
            self
            if self.cuts is None
            else replace(self, keys=[*self.keys, _IS_SPLIT_COLUMN])
        )
        return self.sliced(df).repartition(*self.keys, SLICE_COLUMN), window

    def annotate(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add window aggregates. The result keeps its slice columns, so annotating it again needs no shuffle."""
        df = self.sliced(df)
        slice_keys = [*self.keys, SLICE_COLUMN]
        within_slice = {
            name: spec.over(slice_keys, self.order) for name, spec in aggregates.items()
        }
        if self.cuts is None and self.slice_number is None:
            sums = {
                name: coalesce_zero(within_slice[name])
                for name in aggregates
                if aggregates[name].aggregate is F.sum
            }
            return df.withColumns(within_slice | sums)

        per_slice = (df if self.cuts is None else df.filter(_IS_SPLIT_COLUMN)).groupBy(
            *slice_keys
        )
        per_slice = per_slice.agg(
            *[
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            ]
        )
        carry_columns = {name: f"_carried_{name}" for name in aggregates}
        across_slices = {
            carry_columns[name]: aggregates[name]
            ._replace(value=name)
            .over(self.keys, [SLICE_COLUMN])
            for name in aggregates
        }
        carry_df = per_slice.withColumns(across_slices).drop(*aggregates)
        # Sampling bounds the number of split points, and therefore of slices, so broadcasting is safe.
        carry_df = carry_df if self.cuts is None else F.broadcast(carry_df)

        combined = {
            name: (F.coalesce if spec.rows == "all" else _COMBINERS[spec.aggregate])(
                carry_columns[name], name
            )
            for name, spec in aggregates.items()
        }
        joined_df = join_null_safe(
            df.withColumns(within_slice), carry_df, slice_keys, "left"
        )
        return joined_df.withColumns(combined).drop(*carry_columns.values())


def number_distinct(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Number each group's distinct values from 1 without gaps, in an order that depends only on the values.

    Values are ordered by hash bucket first, which keeps slices evenly sized for any value distribution.
    """
    window = SlicedWindow.by_value(
        keys, [value_column], F.pmod(F.xxhash64(value_column), F.lit(NUMBERING_SLICES))
    )
    annotated_df = window.annotate(df, _earlier=over_preceding(F.sum, F.lit(1)))
    return annotated_df.select(
        *df.columns, (F.col("_earlier") + 1).alias(output_column)
    )


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    slice_width: int,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add ``group_size`` and a descending ``rank`` by the fixed-point ``value_column``, with gaps after ties.

    Only distinct values are ranked, so the input rows are never sorted and any number of tied rows is a single entry.
    """
    value_counts_df = df.groupBy(*keys, value_column).agg(F.count("*").alias("tied"))
    window = SlicedWindow.by_value(
        keys, [value_column], F.floor(F.col(value_column) / slice_width)
    )
    annotated_df = window.annotate(
        value_counts_df,
        higher=over_following(F.sum, "tied"),
        group_size=over_group(F.sum, "tied"),
    )
    ranks_df = annotated_df.select(
        *keys, value_column, (F.col("higher") + 1).alias("rank"), "group_size"
    )
    return join_lookup(
        df, Lookup.of_query(ranks_df), [*keys, value_column], spread_by=spread_by
    )
