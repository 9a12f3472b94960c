"""Helpers for Spark SQL expression strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def double(value: float) -> str:
    """Format a number as an exact SQL double literal; a bare ``1.5`` would parse as a decimal."""
    return f"{float(value)!r}D"


def assign(rows: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    return rows.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
