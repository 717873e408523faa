"""Performance profiles: k-means over the standardised cost, ROI, conversion and engagement of all campaigns.

K-means makes dozens of passes over its input, so a single scan first aggregates the campaigns into fine grid cells,
each with a centroid and a point count, and MLlib clusters the cells. The cell count plateaus as the number of
campaigns grows. Each campaign is then assigned to a cluster using its own feature vector.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.cleaning import all_not_null
from adtally.scaling.concurrency import run_concurrently
from adtally.sources.scratch import checkpoint_rows

PROFILE_COLUMNS = ("acquisition_cost", "roi", "conversion_rate", "engagement_score")

CELLS_PER_STDDEV = 5
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 60

# Iteration stops once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.02

Centroids = list[list[float]]


def campaign_clusters(
    campaigns: DataFrame, k: int = 5, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Assign each campaign a cluster id from 0 to ``k - 1``, or null if any feature column is null."""
    points = _standardise_features(campaigns, columns)
    valid_points = points.filter(F.col("point").isNotNull()).select("point")
    cells = checkpoint_rows(_aggregate_grid_cells(valid_points, len(columns)))
    if cells.isEmpty():
        return points.select("campaign_id", F.lit(None).cast("int").alias("cluster_id"))
    nearest = _nearest(
        _fill_empty_clusters(valid_points, _fit_best_centroids(cells, k), k)
    )
    return points.select(
        "campaign_id",
        F.when(F.col("point").isNotNull(), nearest["cluster_id"]).alias("cluster_id"),
    )


def _standardise_features(campaigns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``campaign_id`` and ``point``, an array of the columns' z-scores. A constant column becomes 0."""
    features = [F.col(name).cast("double") for name in columns]
    moments = [
        F.struct(F.avg(x), F.when(F.min(x) < F.max(x), F.stddev_pop(x)))
        for x in features
    ]
    stats = campaigns.filter(all_not_null(columns)).agg(*moments).first()
    z_scores = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, (mean, stddev) in zip(features, stats, strict=True)
    ]
    return campaigns.select(
        "campaign_id", F.when(all_not_null(columns), F.array(*z_scores)).alias("point")
    )


def _aggregate_grid_cells(points: DataFrame, dimensions: int) -> DataFrame:
    coords = [F.col("point")[axis] for axis in range(dimensions)]
    cells = points.groupBy(*[F.floor(coord * CELLS_PER_STDDEV) for coord in coords])
    centroid = array_to_vector(F.array(*map(F.avg, coords)))
    return cells.agg(centroid.alias("features"), F.count("*").alias("weight")).select(
        "features", "weight"
    )


def _fit_best_centroids(cells: DataFrame, k: int) -> Centroids:
    """Return the lowest-cost centroids across several seeds, since a single run may waste clusters on outliers."""
    params = {
        "k": k,
        "weightCol": "weight",
        "maxIter": MAX_ITERATIONS,
        "tol": TOLERANCE,
        "solver": "row",
    }
    fit_jobs = {
        str(seed): partial(KMeans(seed=seed, **params).fit, cells) for seed in SEEDS
    }
    best_model = min(
        run_concurrently(cells.sparkSession, fit_jobs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest(centroids: Centroids) -> Column:
    """Return the squared ``distance`` from ``point`` to its nearest centroid, and that centroid's ``cluster_id``."""
    candidates = []
    for cluster_id, centroid in enumerate(centroids):
        distance = " + ".join(
            f"power(point[{axis}] - ({coord!r}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        candidates.append(
            F.expr(f"named_struct('distance', {distance}, 'cluster_id', {cluster_id})")
        )
    return F.array_min(F.array(*candidates))


def _fill_empty_clusters(points: DataFrame, centroids: Centroids, k: int) -> Centroids:
    """Add the farthest point as a new centroid until ``k`` clusters are non-empty or every point is a centroid.

    K-means can return fewer than ``k`` clusters when most points are duplicates or fall into a few grid cells.
    """
    while True:
        assignments = points.select("point", _nearest(centroids).alias("nearest"))
        non_empty_ids = sorted(
            row.cluster_id
            for row in assignments.select("nearest.cluster_id").distinct().collect()
        )
        centroids = [centroids[cluster_id] for cluster_id in non_empty_ids]
        if len(centroids) == k:
            return centroids
        farthest = assignments.agg(
            F.max(F.struct("nearest.distance", "point"))
        ).first()[0]
        if farthest.distance == 0:
            return centroids
        centroids.append(farthest.point)
