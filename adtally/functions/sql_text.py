"""Render Python values as Spark SQL literals."""


def sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_literal(value: object, dtype: str) -> str:
    """Return a literal of exactly type ``dtype``, so that predicates using it can be pushed down to the scan."""
    return f"CAST({sql_string(str(value))} AS {dtype})"
