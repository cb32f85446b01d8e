"""Helpers for building SQL expressions and using them with the DataFrame API."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aliased_columns(**exprs: str) -> list[Column]:
    """Return one aliased column per keyword argument, for use in `select` and `agg`."""
    return [F.expr(f"{expr} AS `{name}`") for name, expr in exprs.items()]


def with_expr_columns(rows: DataFrame, /, **exprs: str) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def literal(value: date | str | bool | int | float | None) -> str:
    """Format a Python value as a SQL literal of the matching type."""
    if value is None:
        return "NULL"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def sql_array(values: Iterable[date | str | bool | int | float]) -> str:
    """Format a short list of Python values as a SQL array."""
    return f"array({', '.join(map(literal, values))})"


def sql_struct(**fields: str) -> str:
    """Return SQL for a struct with one field per keyword argument."""
    pairs = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    return f"named_struct({pairs})"


def all_of(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with AND."""
    return "(" + " AND ".join(f"({condition})" for condition in conditions) + ")"


def is_in(value: str, numbers: Iterable[int]) -> str:
    """Return a SQL IN predicate for a list of integers, or `false` if the list is empty."""
    in_list = ", ".join(map(str, sorted(numbers)))
    return f"({value} IN ({in_list}))" if in_list else "false"
