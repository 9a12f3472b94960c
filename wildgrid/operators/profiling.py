"""Data quality reports computed in a single table scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and its total, non-null and null row counts."""
    row_count = F.count("*")
    profiles = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            row_count.alias("row_count"),
            F.count(name).alias("filled_count"),
            (row_count - F.count(name)).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def count_report(
    df: DataFrame, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Count all rows and the rows matching each condition, as ``(section, item, row_count)``."""
    metrics = (
        F.struct(
            F.lit(section).alias("section"),
            F.lit(item).alias("item"),
            F.count_if(condition).alias("row_count"),
        )
        for section, items in {"size": {"rows": F.lit(True)}, **sections}.items()
        for item, condition in items.items()
    )
    return df.agg(F.array(*metrics).alias("lines")).select(F.inline("lines"))


def most_frequent(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent values as ``(item, row_count)``, breaking ties by ascending value."""
    return (
        df.groupBy(F.col(column).alias("item"))
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc_nulls_last("item"))
        .limit(limit)
    )
