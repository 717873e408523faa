"""Exact division. Doubles misround ties (23/160 is 14.375%, not 14.37499%), and decimal ``/`` rounds twice."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient truncated toward zero as a bigint, or null if the denominator is zero."""
    return F.call_function("div", numerator, F.when(denominator != 0, denominator))


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int = 2, via: str = "decimal(30,4)"
) -> Column:
    """Return the exact ratio rounded to ``scale`` decimal places (HALF_UP), or null if the denominator is zero.

    The ratio is first truncated to ``scale + 1`` places, since rounding needs only one extra digit. ``via`` is the
    intermediate type used to scale the numerator: ``bigint`` is much cheaper when it is known to be a small integer.
    """
    scaled_quotient = integer_divide(
        numerator.cast(via) * 10 ** (scale + 1), denominator
    )
    return (scaled_quotient * F.lit(Decimal(1).scaleb(-scale - 1))).cast(
        f"decimal(18,{scale})"
    )


def rounded_percentage(part: Column, total: Column, scale: int = 2) -> Column:
    """Return ``100 * part / total``, rounded exactly to ``scale`` decimal places."""
    return rounded_ratio(part.cast("decimal(24,4)") * 100, total, scale)


def exact_mean_sort_key(total: Column, count: Column) -> Column:
    """Build a sort key that orders by ``total / count``, for totals with four decimal places.

    Unlike a rounded quotient, the key never produces a tie between different means of up to 3e12 values each.
    """
    scaled_total = (total * 10_000).cast("decimal(28,0)")
    remainder = (scaled_total % count).cast("decimal(38,25)")
    return F.struct(
        integer_divide(scaled_total, count).alias("whole"),
        (remainder / count.cast("decimal(13,0)")).alias("fraction"),
    )


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))
