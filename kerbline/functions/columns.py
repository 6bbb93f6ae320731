"""Helpers for aliasing and casting columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    """Convert a column name or SQL expression to a Column; return a Column unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def named(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def as_text(col_name: str, alias: str | None = None) -> Column:
    """Cast a number to a decimal string or a date to ``yyyy-MM-dd``; keep its name by default."""
    return F.expr(f"CAST(`{col_name}` AS STRING) AS `{alias or col_name}`")
