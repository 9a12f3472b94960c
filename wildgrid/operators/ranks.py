"""Exact ranks and quantiles that avoid sorting a large group in a single task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wildgrid.functions.sql import assign, double
from wildgrid.sources.scratch import materialise

ROWS_PER_RANGE = 500_000
MAX_RANGES = 20_000

# Upper bound of the window frame for each type of sum.
WINDOW_FRAME_ENDS = {
    "before": "1 PRECEDING",
    "through": "CURRENT ROW",
    "total": "UNBOUNDED FOLLOWING",
}

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``<weight>_through`` and ``<weight>_total`` columns for each weight column.

    These hold the cumulative sum through the current row and the group total, respectively.
    ``order_cols`` must be unique within a group. If any group has more than ``rows_per_range``
    rows, the table is range-partitioned, and each partition is summed independently and then
    offset by the subtotals of the preceding partitions.
    """
    df = materialise(df)
    row_count = df.count()
    large_groups = df.groupBy(*keys).count().filter(f"count > {rows_per_range}")
    if row_count <= rows_per_range or large_groups.isEmpty():
        running_exprs, total_exprs = (
            _window_sum_exprs(keys, order_cols, weight_cols, frame)
            for frame in ("through", "total")
        )
        return assign(df, **running_exprs, **total_exprs)

    # Range boundaries are sampled, so materialise the partition IDs to keep them stable on reuse.
    num_partitions = min(math.ceil(row_count / rows_per_range), MAX_RANGES)
    partitioned = df.repartitionByRange(num_partitions, *keys, *order_cols)
    with_range_id = materialise(partitioned.withColumn("range", F.spark_partition_id()))
    with_range_id = with_range_id.withColumn("stretch", F.struct(*keys, "range"))
    subtotals = with_range_id.groupBy(*keys, "range", "stretch").agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    offset_exprs, total_exprs = (
        _window_sum_exprs(keys, ["range"], weight_cols, frame)
        for frame in ("before", "total")
    )
    offsets = assign(subtotals, **offset_exprs, **total_exprs).select(
        "stretch", *offset_exprs, *total_exprs
    )
    local_exprs = _window_sum_exprs(["stretch"], order_cols, weight_cols, "through")
    running_exprs = {
        name: f"{local_exprs[name]} + zeroifnull({offset})"
        for name, offset in zip(local_exprs, offset_exprs)
    }
    with_totals = assign(with_range_id.join(offsets, "stretch"), **running_exprs)
    return with_totals.select(*df.columns, *running_exprs, *total_exprs)


def _window_sum_exprs(
    keys: Sequence[str],
    order_cols: Sequence[str],
    weight_cols: Sequence[str],
    frame: str,
) -> dict[str, str]:
    window = f"""PARTITION BY {", ".join(keys)} ORDER BY {", ".join(order_cols)}
        ROWS BETWEEN UNBOUNDED PRECEDING AND {WINDOW_FRAME_ENDS[frame]}"""
    return {
        f"{weight}_{frame}": f"sum({weight}) OVER ({window})" for weight in weight_cols
    }


def ranked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, frequency: Column
) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with cumulative frequencies."""
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).alias("value"))
        .agg(F.sum(frequency).alias("copies"))
        .withColumn("amount", F.col("value").cast("double") * F.col("copies"))
    )
    return running_totals(value_counts, keys, ["value"], ["copies", "amount"])


def quantile(probability: float) -> Column:
    """Return an aggregate over ``ranked_values`` for the exact, linearly interpolated quantile."""
    position = f"((copies_total - 1) * {double(probability)})"
    lower, upper = (
        f"min(if(copies_through > {round_func}({position}), double(value), NULL))"
        for round_func in ("floor", "ceil")
    )
    return F.expr(
        f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    frequency: Column,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quantiles per group.

    Each row represents ``frequency`` records. Groups with no non-null values are omitted.
    """
    count = F.sum("copies")
    deviation = F.col("value") - F.col("amount_total") / F.col("copies_total")
    variance = F.try_divide(F.sum(deviation * deviation * F.col("copies")), count - 1)
    return (
        ranked_values(df, keys, value_col, frequency)
        .groupBy(*keys)
        .agg(
            count.alias("value_count"),
            (F.sum("amount") / count).alias("mean_value"),
            F.sqrt(variance).alias("stddev_value"),
            F.min("value").alias("min_value"),
            *(
                quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def median(df: DataFrame, value_col: str, frequency: Column) -> float | None:
    """Return a column's exact frequency-weighted median, or None if it has no non-null values."""
    ranked = ranked_values(
        df.withColumn("measure", F.lit(value_col)), ["measure"], value_col, frequency
    )
    return ranked.agg(quantile(0.5)).first()[0]
