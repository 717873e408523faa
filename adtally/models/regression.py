"""Ordinary least squares regression of ROI on the other measures.

Means and covariances are computed in one scan, and the size of the normal equations depends only on the number of
features. MLlib's ``LinearRegression`` is avoided because it picks a solution even when the fit is not unique, and
that case must be reported.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from adtally.operators.cleaning import all_not_null

FEATURES = (
    "acquisition_cost",
    "clicks",
    "impressions",
    "conversion_rate",
    "engagement_score",
)

# Features are treated as collinear, up to rounding error, if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


def roi_regression(
    campaigns: DataFrame, features: Sequence[str] = FEATURES, target: str = "roi"
) -> DataFrame:
    """Return one row per term, intercept first. Coefficients and ``r_squared`` are null if the fit is not unique."""
    columns = [*features, target]
    observations = campaigns.filter(all_not_null(columns)).selectExpr(
        *[f"double({name}) AS {name}" for name in columns]
    )
    # Use the aggregates with the smallest buffers, since Spark disables whole-stage codegen above 100 buffer fields.
    pairs = combinations_with_replacement(columns, 2)
    covariance_exprs = [
        f"var_pop({a})" if a == b else f"covar_pop({a}, {b})" for a, b in pairs
    ]
    moments = observations.selectExpr(
        "count(1) AS n",
        f"array({', '.join(f'sum({name}) / count(1)' for name in columns)}) AS means",
        f"array({', '.join(f'min({name}) < max({name})' for name in columns)}) AS varies",
        f"array({', '.join(covariance_exprs)}) AS covariances",
    ).first()
    coefficients, r_squared = _solve_least_squares(moments) or (
        [None] * len(columns),
        None,
    )
    terms = pa.table(
        {
            "term": ["intercept", *features],
            "coefficient": pa.array(coefficients, pa.float64()),
        }
    )
    return campaigns.sparkSession.createDataFrame(terms).withColumns(
        {
            "n_campaigns": F.lit(moments.n).cast("bigint"),
            "r_squared": F.lit(r_squared).cast("double"),
        }
    )


def _solve_least_squares(moments: Row) -> tuple[list[float], float | None] | None:
    """Return ``([intercept, *slopes], r_squared)``, or None if the fit is not unique. The target is the last column."""
    n_columns = len(moments.means)
    if moments.n < n_columns or not all(moments.varies[:-1]):
        return None
    covariance = np.zeros((n_columns, n_columns))
    covariance[np.triu_indices(n_columns)] = moments.covariances
    covariance += np.triu(covariance, 1).T

    stddevs = np.sqrt(covariance.diagonal()[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return None
    if not moments.varies[-1]:
        return [moments.means[-1], *[0.0] * (n_columns - 1)], None
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return [intercept, *slopes], min(
        1.0, float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
    )
