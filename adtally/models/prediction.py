"""ROI prediction with additive models.

All features are categorical: dimensions are used as is and numeric values are bucketed. Nulls therefore form their
own category, outliers cannot distort a slope, and unseen categories contribute nothing. MLlib fits the most frequent
categories, with L2 regularisation to shrink the rare ones. The regression solves the normal equations, built from
category co-occurrence counts and label sums in one pass over all rows. The classifier is iterative, so it trains on
a bounded sample.

Company cardinality grows with the data, so companies cannot be model coefficients. Instead, each gets an offset from
its aggregated residuals after fitting: one regularised Newton step, which is the exact optimum for squared error.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.arithmetic import coalesce_zero
from adtally.scaling.joins import Lookup, join_lookup
from adtally.schemas import LABEL_WIDTHS

# Campaigns whose id is divisible by this form the holdout set. The rest form the training set.
HOLDOUT_MODULUS = 5
HIGH_ROI_THRESHOLD = 5

MAX_CATEGORIES = 2048
MAX_CLASSIFIER_ROWS = 2_000_000
MAX_ITERATIONS = 25
TOLERANCE = 1e-4

# A single Newton step overshoots for probabilities near 0 or 1, so log-odds offsets are clipped to this magnitude.
MAX_LOG_ODDS = 4


class _PredictionTask(NamedTuple):
    """Training configuration. ``prior`` is the L2 penalty weight, on the same scale as one row's ``curvature``."""

    label: Column
    estimator: Callable[..., Estimator]
    estimate: Column
    curvature: Column
    prior: float
    estimate_without_data: float
    max_rows: int | None = None


def _log_bucket(column: str) -> Column:
    """Bucket a column on a log scale, with each bucket spanning a factor of sqrt(2)."""
    return F.expr(f"floor(2 * log2(if({column} < 1, 1, {column})))")


def launch_features() -> dict[str, Column]:
    """Return the features known before a campaign launches, excluding its company."""
    return {
        **{name: F.col(name) for name in LABEL_WIDTHS if name != "company"},
        "channel_and_audience": F.struct("channel_used", "target_audience"),
        "season": F.month("campaign_date"),
        "cost_band": _log_bucket("acquisition_cost"),
    }


def result_features() -> dict[str, Column]:
    """Return the features measured while a campaign runs."""
    return {
        "conversion_pct": F.floor(F.col("conversion_rate") * 100),
        "engagement": F.col("engagement_score"),
        "clicks_band": _log_bucket("clicks"),
    }


def _score_holdout(
    campaigns: DataFrame, features: Mapping[str, Column], task: _PredictionTask
) -> DataFrame:
    """Fit the model and return the holdout campaigns with their ``estimate`` and per-company ``offset``."""
    hashes = [
        F.xxhash64(F.lit(name), value).cast("string")
        for name, value in features.items()
    ]
    label = task.label.cast("double").alias("label")
    categories = F.array(*hashes).alias("categories")
    dataset = campaigns.select("campaign_id", "company", "roi", label, categories)
    is_holdout = F.col("campaign_id") % HOLDOUT_MODULUS == 0
    training = dataset.filter(~is_holdout)
    holdout = dataset.filter(is_holdout)
    n_training = training.count()
    if n_training == 0:
        return holdout.withColumns(
            {"estimate": F.lit(task.estimate_without_data), "offset": F.lit(0.0)}
        )

    sample_size = min(n_training, task.max_rows or n_training)
    sample = training.filter(
        F.pmod(F.xxhash64("campaign_id"), F.lit(n_training)) < sample_size
    )
    encoder = CountVectorizer(
        inputCol="categories", outputCol="features", vocabSize=MAX_CATEGORIES
    ).fit(sample)
    model = task.estimator(
        standardization=False, regParam=task.prior / sample_size
    ).fit(encoder.transform(sample))

    fitted = model.transform(encoder.transform(training)).withColumn(
        "estimate", task.estimate
    )
    offset = F.sum(F.col("label") - F.col("estimate")) / (
        F.sum(task.curvature) + task.prior
    )
    offsets = Lookup.of_query(fitted.groupBy("company").agg(offset.alias("offset")))
    scored = model.transform(encoder.transform(holdout))
    scored = scored.select(
        "campaign_id", "company", "roi", task.estimate.alias("estimate")
    )
    return join_lookup(
        scored, offsets, ["company"], "left", ["campaign_id"]
    ).withColumn("offset", coalesce_zero("offset"))


def predict_roi(campaigns: DataFrame) -> DataFrame:
    """Predict ROI for the holdout campaigns from their launch and result features."""
    linear = partial(LinearRegression, solver="normal")
    task = _PredictionTask(
        F.col("roi"),
        linear,
        F.col("prediction"),
        F.lit(1.0),
        prior=8.0,
        estimate_without_data=0.0,
    )
    scored = _score_holdout(campaigns, launch_features() | result_features(), task)
    return scored.selectExpr("campaign_id", "roi", "estimate + offset AS predicted_roi")


def classify_high_roi(
    campaigns: DataFrame,
    threshold: float = HIGH_ROI_THRESHOLD,
    max_rows: int = MAX_CLASSIFIER_ROWS,
) -> DataFrame:
    """Predict the probability that each holdout campaign's ROI is at least ``threshold``, using launch features.

    Coefficients are fitted on at most about ``max_rows`` campaigns. Company offsets use the full training set.
    """
    is_high_roi = F.col("roi") >= threshold
    base_prob = F.col("estimate")
    logistic = partial(
        LogisticRegression, family="binomial", maxIter=MAX_ITERATIONS, tol=TOLERANCE
    )
    estimate = vector_to_array(F.col("probability"))[1]
    variance = base_prob * (1 - base_prob)
    task = _PredictionTask(
        is_high_roi,
        logistic,
        estimate,
        variance,
        prior=2.0,
        estimate_without_data=0.5,
        max_rows=max_rows,
    )
    positive_weight = base_prob * F.expr(
        f"exp(greatest(-{MAX_LOG_ODDS}, least({MAX_LOG_ODDS}, offset)))"
    )
    probability = (positive_weight / (positive_weight + (1 - base_prob))).alias(
        "probability"
    )
    scored = _score_holdout(campaigns, launch_features(), task)
    return scored.select("campaign_id", is_high_roi.alias("is_high_roi"), probability)
