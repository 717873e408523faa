"""Top-k selection over large, wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k_rows(
    df: DataFrame, column: str, k: int, descending: bool, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``column``, with ``ties`` as tiebreakers. Rows where it is null are excluded.

    The k-th value is computed from ``column`` alone and pushed down as a filter to the full-row scan, which
    then skips Parquet pages that contain no candidates.
    """
    order = F.desc(column) if descending else F.asc(column)
    top_values_df = (
        df.select(column).filter(F.col(column).isNotNull()).orderBy(order).limit(k)
    )
    threshold = top_values_df.agg(
        F.min(column) if descending else F.max(column)
    ).scalar()
    candidates_df = df.filter(
        F.col(column) >= threshold if descending else F.col(column) <= threshold
    )
    return candidates_df.orderBy(order, *ties).limit(k)
