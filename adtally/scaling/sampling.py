"""Detect skewed keys in a table by sampling.

The sample only determines how work is distributed across tasks. Every row is processed regardless of the sample, so an
unrepresentative sample can slow a job down but cannot change its result.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16
_SEED = 17


class SplitPoints(NamedTuple):
    """Split points for skewed keys. ``points`` has one row per key, with the sorted split points in ``_cuts``."""

    points: DataFrame
    most_per_key: int


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions the session uses for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def find_split_points(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slices: int | None = None
) -> SplitPoints | None:
    """Find the ``order`` values that split each skewed key into slices of about ``1 / slices`` of all rows.

    Keys with fewer rows than that are not split. Returns None if no key is split. There are at most
    ``2 * MAX_SLICES`` split points for any input, so they can be broadcast. They are collected once, so retried tasks
    see the same values.
    """
    sample_size = SAMPLES_PER_SLICE * min(
        slices or SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession),
        MAX_SLICES,
    )
    fraction = min(1.0, sample_size / max(df.count(), 1))
    # The fraction only sets the expected sample size; the limit adds a hard upper bound.
    sample_df = df.select(*keys, *order).sample(fraction, _SEED).limit(2 * sample_size)
    sorted_values = F.sort_array(F.collect_list(F.struct(*order)))
    boundaries = F.filter(
        sorted_values, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    points_df = (
        sample_df.groupBy(*keys)
        .agg(boundaries.alias("_cuts"))
        .filter(F.size("_cuts") > 0)
    )
    points = points_df.toArrow()
    if points.num_rows == 0:
        return None
    return SplitPoints(
        df.sparkSession.createDataFrame(points, points_df.schema),
        max(map(len, points["_cuts"])),
    )
