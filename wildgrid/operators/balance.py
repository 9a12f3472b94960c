"""Partitioning and join helpers for handling row fan-out and data skew."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.sources.scratch import materialise
from wildgrid.sources.tables import create_small_table

# A join key with more rows than this is salted across multiple tasks.
ROWS_PER_SALT_BUCKET = 20_000
MAX_BROADCAST_KEYS = 1_000_000

# Spark streams shuffle output into up to this many partitions; above that, it buffers and sorts.
MAX_STREAMED_PARTITIONS = 200


def target_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions needed to keep the session's executors busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_parallelism(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition small but compute-heavy data by the keys, or round-robin if none are given.

    The partition count is explicit because adaptive query execution (AQE) would otherwise
    coalesce these partitions based on their size in bytes.
    """
    return df.repartition(target_partition_count(df.sparkSession), *keys)


def repartition_without_buffering(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition the output of a few very large tasks by key, without buffering shuffle writes."""
    return df.repartition(
        min(target_partition_count(df.sparkSession), MAX_STREAMED_PARTITIONS), key
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table is within the session's auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups up to ``max_group_size``, and those of larger groups (or None).

    Callers can collect each small group into one row and process the skewed groups without
    loading a whole group into memory. The keys must not be null.
    """
    skewed_keys_df = (
        df.groupBy(*keys).count().filter(F.col("count") > max_group_size).select(*keys)
    )
    if skewed_keys_df.isEmpty():
        return df, None
    skewed_keys_df = materialise(skewed_keys_df)
    if skewed_keys_df.count() <= MAX_BROADCAST_KEYS:
        skewed_keys_df = F.broadcast(skewed_keys_df)
    small_df, large_df = (
        adaptive_skew_join(df, skewed_keys_df, keys, how)
        for how in ("left_anti", "left_semi")
    )
    return small_df, repartition_for_parallelism(large_df)


def find_skewed_keys(
    counts_df: DataFrame, rows_per_bucket: int = ROWS_PER_SALT_BUCKET
) -> dict[int, int]:
    """Map the most frequent keys in ``(key, count)`` rows to their number of salt buckets.

    At most four keys per task are considered; any other has under a quarter of a task's rows.
    """
    num_tasks = target_partition_count(counts_df.sparkSession)
    top_keys = (
        counts_df.filter(F.col("count") > rows_per_bucket)
        .orderBy(F.desc("count"))
        .take(4 * num_tasks)
    )
    return {
        key: min(math.ceil(count / rows_per_bucket), 4 * num_tasks)
        for key, count in top_keys
    }


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    buckets_by_key: Mapping[int, int],
    salt_expr: str,
    how: str,
    on: Sequence[str] = (),
    gather: Callable[
        [DataFrame, Sequence[str]], DataFrame
    ] = lambda lookup_df, keys: lookup_df,
) -> DataFrame:
    """Run an inner or left join, salting the keys from ``find_skewed_keys`` with ``salt_expr``.

    Lookup rows are replicated only for skewed keys. AQE cannot handle this skew when the lookup
    side comes directly from an aggregation.

    ``key`` is the join column, or a SQL expression that maps the join columns ``on`` to an integer.
    ``gather`` may aggregate the lookup by the keys it receives, sharing one shuffle with the join.
    """
    join_keys = list(on or [key])
    if not buckets_by_key:
        return df.join(gather(lookup_df, join_keys), join_keys, how)
    skewed_keys_df = create_small_table(
        df.sparkSession, buckets_by_key.items(), "crowded_key bigint, shares int"
    )

    def add_salt(side_df: DataFrame, bucket_expr: str) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(skewed_keys_df), F.expr(f"{key} = crowded_key"), "left"
        )
        return joined_df.fillna({"shares": 1}).selectExpr(
            *side_df.columns, f"{bucket_expr} AS salt"
        )

    replicated_df = add_salt(lookup_df, "explode(sequence(0L, shares - 1))")
    salted_df = add_salt(df, f"pmod({salt_expr}, shares)")
    join_keys.append("salt")
    return salted_df.join(gather(replicated_df, join_keys), join_keys, how).drop("salt")


def adaptive_skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left (outer, semi or anti) join that lets AQE split skewed partitions.

    AQE splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on its partitioning. Packing the join keys into one struct guarantees both,
    even if the lookup is an aggregate. It also makes the join null-safe.
    """
    key_struct = F.struct(*keys)
    keyed_lookup_df = lookup_df.withColumn("join_key", key_struct).drop(*keys)
    return (
        df.withColumn("join_key", key_struct)
        .join(keyed_lookup_df, "join_key", how)
        .drop("join_key")
    )
