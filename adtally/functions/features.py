"""Features derived from a single campaign record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.arithmetic import rounded_ratio

# Cost bucket boundaries in dollars, and the bucket labels in ascending order of cost.
COST_EDGES = (5000, 10000, 15000)
COST_LABELS = ("Low (<5K)", "Medium (5K-10K)", "High (10K-15K)", "Very High (15K+)")


def ctr() -> Column:
    """Return the click-through rate in percent, rounded exactly to 2 decimal places; null for zero impressions."""
    return rounded_ratio(
        F.col("clicks").cast("bigint") * 100, F.col("impressions"), via="bigint"
    )


def ctr_unrounded() -> Column:
    """Return the click-through rate in percent as a double; null for zero impressions."""
    return F.try_divide(F.col("clicks") * 100.0, F.col("impressions"))


def duration_days() -> Column:
    """Parse the unsigned integer before the first space in ``duration``, ignoring the unit; null if invalid."""
    number = F.substring_index("duration", " ", 1)
    return F.when(number.rlike(r"\A[0-9]+\z"), number.try_cast("int"))


def cost_bucket(
    edges: Sequence[int] = COST_EDGES, labels: Sequence[str] = COST_LABELS
) -> Column:
    """Return the bucket label for ``acquisition_cost``. Lower bounds are inclusive."""
    cost = F.col("acquisition_cost")
    bucket = F.when(cost >= edges[-1], labels[-1])
    for edge, label in zip(edges, labels[:-1], strict=True):
        bucket = bucket.when(cost < edge, label)
    return bucket


def month_label(date: Column | str = "campaign_date") -> Column:
    """Format a date as yyyy-MM. Unlike ``date_format``, this does not depend on the session time zone."""
    date_col = F.col(date) if isinstance(date, str) else date
    return F.substring_index(date_col.cast("string"), "-", 2)


def month_number(date: Column | str = "campaign_date") -> Column:
    """Return the number of months since January of year 0, so that months can be subtracted and enumerated."""
    return F.year(date) * 12 + F.month(date) - 1


def month_number_label(number: Column) -> Column:
    """Format a ``month_number`` value as yyyy-MM."""
    return F.when(
        number.isNotNull(),
        F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1),
    )
