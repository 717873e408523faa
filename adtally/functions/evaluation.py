"""Control how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so Catalyst does not inline it into downstream filters."""
    return F.explode(F.array(expr))
