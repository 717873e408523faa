"""Compute any number of Pearson correlations in a single scan."""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.features import with_ctr

# Maps each column of the correlation report to the two measures it correlates.
REPORTED_PAIRS = {
    "corr_clicks_impressions": ("clicks", "impressions"),
    "corr_clicks_roi": ("clicks", "roi"),
    "corr_impressions_roi": ("impressions", "roi"),
    "corr_conversionrate_roi": ("conversion_rate", "roi"),
    "corr_cost_roi": ("acquisition_cost", "roi"),
    "corr_engagement_roi": ("engagement_score", "roi"),
}

# The measures on both axes of the heatmap.
HEATMAP_COLUMNS = ("clicks", "impressions", "roi", "acquisition_cost", "ctr")


def correlations(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Return one row with a coefficient for each named pair, computed over the rows where both values are present.

    A coefficient is null if either column is constant over those rows. In that case the built-in ``corr`` fails, or
    returns noise if rounding error leaves a nonzero variance; comparing min and max detects it reliably. Pairs are
    aggregated in long format, because a wide aggregation would exceed Spark's code generation limits.
    """
    columns = sorted({name for pair in pairs.values() for name in pair})
    numeric_df = df.selectExpr(*[f"double(`{name}`) AS `{name}`" for name in columns])
    stack_args = ", ".join(
        f"{index}, `{a}`, `{b}`" for index, (a, b) in enumerate(pairs.values())
    )
    points = numeric_df.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
    ).dropna()
    coefficient = "greatest(-1D, least(1D, try_divide(covar_pop(x, y), sqrt(covar_pop(x, x) * covar_pop(y, y)))))"
    by_pair = points.groupBy("pair").agg(
        F.expr(f"if(min(x) < max(x) AND min(y) < max(y), {coefficient}, NULL) AS r")
    )
    return by_pair.selectExpr(
        *[
            f"max(if(pair = {index}, r, NULL)) AS `{name}`"
            for index, name in enumerate(pairs)
        ]
    )


def correlation_pairs(campaigns: DataFrame) -> DataFrame:
    """Return one row with the reported correlations to 4 decimal places, plus the unrounded cost-ROI correlation."""
    rounded_exprs = [f"round({name}, 4) AS {name}" for name in REPORTED_PAIRS]
    return correlations(campaigns, REPORTED_PAIRS).selectExpr(
        *rounded_exprs, "corr_cost_roi AS corr_cost_roi_manual"
    )


def correlation_matrix(
    campaigns: DataFrame, columns: Sequence[str] = HEATMAP_COLUMNS
) -> DataFrame:
    """Return one row per ordered column pair. Each pair is computed once and mirrored, so the matrix is symmetric."""
    upper_triangle = {
        f"{a}_with_{b}": (a, b)
        for a, b in combinations_with_replacement(sorted(columns), 2)
    }
    cells = [
        f"'{a}', '{b}', {min(a, b)}_with_{max(a, b)}"
        for a, b in product(columns, repeat=2)
    ]
    stack_expr = (
        f"stack({len(cells)}, {', '.join(cells)}) AS (column_a, column_b, correlation)"
    )
    return correlations(with_ctr(campaigns), upper_triangle).selectExpr(stack_expr)
