"""Split CSV text into lines and fields. All readers share one pattern so that fields are parsed consistently.

``from_csv`` is avoided: it needs a fixed field count, fails on very wide lines, and treats U+FFFF as end of line.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.parsing import missing_to_null

BYTE_ORDER_MARK = "\ufeff"

_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
# After a comma: a quoted field (inner quotes doubled), a malformed one plus the rest of the line, or an unquoted one.
_FIELD_PATTERN = rf'(?s),({_QUOTED_FIELD_PATTERN}(?=,|\z)|".*+|[^,]*+)'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF line endings."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def split_fields(line: Column | str) -> Column:
    """Split a line into fields, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN))


def has_field_count(fields: Column, expected_count: Column | int) -> Column:
    """Check that a line has ``expected_count`` fields and that every quoted field is properly closed."""
    last = F.element_at(fields, -1)
    return (F.array_size(fields) == expected_count) & (
        ~last.startswith('"') | last.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    )


def unquote_sql(field: str) -> str:
    """Return the SQL equivalent of ``unquote`` for lines that pass ``has_field_count``.

    With many columns, SQL strings are much faster to plan.
    """
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.endswith('"') & (field != '"'), inner
    ).otherwise(field)


def find_header_indexes(header: Column | str, column_names: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first occurrence in the header, or -1 if it is missing."""
    return F.transform(
        F.lit(list(column_names)),
        lambda name: F.array_position(header, name).cast("int") - 1,
    )


def extract_field_values(fields: Column | str, indexes: Column | str) -> Column:
    """Return the unquoted values at ``indexes``, with null for absent fields and missing-value tokens."""
    selected_fields = F.transform(indexes, lambda index: F.get(fields, index))
    return F.transform(F.transform(selected_fields, unquote), missing_to_null)
