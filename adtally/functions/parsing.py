"""Strict parsing of raw strings. Malformed or overflowing values become null and never raise an error.

Spark's casts are more lenient than the input format allows (tabs around a number, ``2023-1`` as a date), so each
cast is guarded by a regex.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegralType

from adtally.schemas import CAMPAIGN_TYPES

# Tokens that represent a missing value in source files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN")

# Date formats used in source files.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy/MM/dd")

_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PLAIN_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}\z"
_NUMBER_PATTERN = rf"\A{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]+)?\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def missing_to_null(text: Column) -> Column:
    """Replace empty strings and missing-value tokens with null."""
    tokens = F.expr(f"array{MISSING_TOKENS}")
    return F.when(
        (F.octet_length(text) > max(map(len, MISSING_TOKENS)))
        | ~F.array_contains(tokens, text),
        text,
    )


def is_numeral(text: Column) -> Column:
    """Check whether the trimmed text is a number with an optional sign, decimal point and exponent."""
    return F.trim(text).rlike(_NUMBER_PATTERN)


def parse_integer(text: Column, data_type: DataType | str = "int") -> Column:
    """Parse optionally signed ASCII digits as ``data_type``."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_INTEGER_PATTERN), trimmed.try_cast(data_type))


def parse_decimal(text: Column, data_type: DecimalType) -> Column:
    """Parse a number as ``data_type``, rounding extra decimal places half away from zero.

    The magnitude of a value in scientific notation is checked as a double first: casting ``1e-999999999`` directly
    to a decimal would make the JVM expand a billion digits.
    """
    trimmed = F.trim(text)
    exact = trimmed.try_cast(data_type.simpleString())
    magnitude = F.abs(trimmed.try_cast("double"))
    with_exponent = F.when(
        magnitude < 1e-40, F.lit(0).cast(data_type.simpleString())
    ).when(magnitude < 1e40, exact)
    return F.when(trimmed.rlike(_PLAIN_NUMBER_PATTERN), exact).when(
        trimmed.rlike(_NUMBER_PATTERN), with_exponent
    )


def parse_currency(
    text: Column, data_type: DecimalType = CAMPAIGN_TYPES["acquisition_cost"]
) -> Column:
    """Parse a dollar amount such as ``$16,174.00`` or ``-$120``."""
    return parse_decimal(F.replace(F.replace(text, F.lit("$")), F.lit(",")), data_type)


def parse_date(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd date in year 0001 or later."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed.try_cast("date"))


def parse_date_formats(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date using the first of ``formats`` that gives a valid result.

    Each format consists of ``yyyy``, ``MM``, ``dd`` and literal separators. The text is rearranged to ISO order and
    never converted to a timestamp, so neither the time zone nor the session's parser policy can shift the date.
    """
    candidates = []
    for date_format in formats:
        pattern = re.escape(date_format)
        for part in ("yyyy", "MM", "dd"):
            if date_format.count(part) != 1:
                raise ValueError(
                    f"date format {date_format!r} must hold {part} exactly once"
                )
            pattern = pattern.replace(part, f"(?<{part}>[0-9]{{{len(part)}}})")
        pattern = rf"\A *{pattern} *\z"
        iso_text = F.regexp_replace(text, pattern, "${yyyy}-${MM}-${dd}")
        candidates.append(F.when(text.rlike(pattern), parse_date(iso_text)))
    return F.coalesce(*candidates)


def parse_campaign_column(name: str) -> Column:
    """Parse the raw campaign column ``name`` as its schema type. String columns are returned unchanged."""
    text = F.col(name)
    data_type = CAMPAIGN_TYPES[name]
    if name == "acquisition_cost":
        return parse_currency(text)
    if isinstance(data_type, DecimalType):
        return parse_decimal(text, data_type)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, DateType):
        return parse_date(text)
    return text
