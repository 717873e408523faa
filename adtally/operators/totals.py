"""Additive campaign totals by grouping key, used as the input to every breakdown and trend report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions import features, measures
from adtally.functions.arithmetic import coalesce_zero
from adtally.sources.scratch import checkpoint_rows

# Grouping keys that are not stored columns.
_DERIVED_KEYS = {
    "month_number": features.month_number,
    "cost_bucket": features.cost_bucket,
}


def _with_derived_keys(campaigns: DataFrame, keys: Sequence[str]) -> DataFrame:
    return campaigns.withColumns(
        {key: _DERIVED_KEYS[key]() for key in keys if key not in campaigns.columns}
    )


class SharedTotals:
    """Overall and per-key totals precomputed in a single scan. Reports accept this in place of a campaign DataFrame."""

    def __init__(self, campaigns: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        grouped = _with_derived_keys(campaigns, keys).groupingSets(
            [[], *[[key] for key in keys]], *keys
        )
        grouped_by = F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys])
        self._rows = checkpoint_rows(
            grouped.agg(grouped_by.alias("grouped_by"), *measures.totals())
        )

    def by(self, key: str | None = None) -> DataFrame:
        if key is not None:
            return self._rows.filter(F.col("grouped_by") == key).select(
                key, *measures.TOTAL_EXPRESSIONS
            )
        # Re-aggregate because grouping sets return no rows for an empty table, whereas a global aggregate returns one.
        global_aggregates = [
            (
                coalesce_zero(F.max(name))
                if expression.startswith("count")
                else F.max(name)
            ).alias(name)
            for name, expression in measures.TOTAL_EXPRESSIONS.items()
        ]
        return self._rows.filter(F.col("grouped_by").isNull()).agg(*global_aggregates)


Campaigns = DataFrame | SharedTotals


def totals_by(campaigns: Campaigns, *keys: str) -> DataFrame:
    """Return one row of totals per group, or exactly one row if no keys are given.

    Key values are compared exactly, and null forms its own group.
    """
    if isinstance(campaigns, SharedTotals):
        return campaigns.by(*keys)
    return _with_derived_keys(campaigns, keys).groupBy(*keys).agg(*measures.totals())
