"""Incremental exact deduplication against a persistent index of previously seen texts.

The index is a Parquet folder of ``(digest, keep_id)``, bucketed and sorted by digest. Each batch is
aggregated to one row per digest, shuffled into the same buckets and sort-merge joined with the
index, so the index itself is never shuffled. New digests are appended.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.llm.corpus import WHITE_SPACE, null_to_empty
from wildgrid.operators.balance import adaptive_skew_join, target_partition_count
from wildgrid.sources import files
from wildgrid.sources.scratch import materialise

LAYOUT_FILE = "_layout.json"


class DigestIndex(NamedTuple):
    """A handle to an index folder registered as a bucketed table in the session catalog."""

    spark: SparkSession
    table: str
    buckets: int

    def merge(self, df: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``df`` with the index on ``digest``, bucket by bucket."""
        index_df = self.spark.table(self.table).hint("merge")
        return df.repartition(self.buckets, "digest").join(index_df, "digest", how)

    def add(self, entries: DataFrame) -> None:
        """Append the ``(digest, keep_id)`` rows not yet indexed. Expects one row per digest."""
        self.merge(entries.select("digest", "keep_id"), "left_anti").write.insertInto(
            self.table
        )


@contextmanager
def open_index(
    spark: SparkSession, folder: str, buckets: int | None = None
) -> Iterator[DigestIndex]:
    """Open or create the index in ``folder``. Concurrent writers are not supported.

    A new index has ``buckets`` buckets, by default one per task. The bucket count is stored in the
    folder, so any later session can open the index regardless of its catalog.
    """
    layout_path = f"{folder}/{LAYOUT_FILE}"
    if not files.exists(spark, layout_path):
        files.publish_text(
            spark,
            layout_path,
            json.dumps({"buckets": buckets or target_partition_count(spark)}),
        )
    buckets = json.loads(files.read_text(spark, layout_path))["buckets"]
    table = f"digest_index_{uuid.uuid4().hex}"
    location = (
        files.qualify_path(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    )
    spark.sql(
        f"""
        CREATE TABLE {table} (digest binary, keep_id bigint) USING parquet
        CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets:d} BUCKETS LOCATION '{location}'"""
    )
    try:
        yield DigestIndex(spark, table, buckets)
    finally:
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        spark.sql(f"DROP TABLE {table}")


def text_digest(text: Column | str) -> Column:
    """Return the binary SHA-256 of the full text without ASCII whitespace; null counts as empty."""
    return F.unhex(
        F.sha2(F.regexp_replace(null_to_empty(text), f"[{WHITE_SPACE}]+", ""), 256)
    )


def deduplicate(
    docs: DataFrame, index_folder: str, buckets: int | None = None
) -> DataFrame:
    """Flag duplicates in a batch of documents against the index, and index the new texts.

    For each input row, returns ``doc_id``, ``digest``, the ``keep_id`` of the row retained for its
    text, the ``group_size`` of that text in this batch, and a ``kept`` flag. An already indexed
    text keeps its existing ``keep_id``. Among new duplicates, the row with the most code points is
    kept, with ties broken by smallest id, nulls last; if that row is repeated, exactly one copy is
    kept. Null, empty and blank texts are treated as equal.

    Idempotent: replaying a batch, e.g. after a crash, gives the same result and adds no entries
    twice.
    """
    length = F.length(null_to_empty("text")).alias("length")
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed = materialise(
        docs.select("doc_id", text_digest("text").alias("digest"), length, row_id)
    )
    sort_key = F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id", "serial")
    best = F.min(sort_key).alias("best")
    group_size = F.count("*").alias("group_size")
    groups = materialise(hashed.groupBy("digest").agg(best, group_size))
    with open_index(docs.sparkSession, index_folder, buckets) as index:
        index.add(groups.withColumn("keep_id", F.col("best.doc_id")))
        indexed_groups = materialise(index.merge(groups, "inner"))
    is_kept = F.expr("serial = best.serial AND doc_id <=> keep_id").alias("kept")
    joined = adaptive_skew_join(hashed, indexed_groups, ["digest"])
    return joined.select("doc_id", "keep_id", "group_size", is_kept, "digest")


def compact_index(
    spark: SparkSession, folder: str, target_folder: str, buckets: int
) -> None:
    """Rewrite a large or fragmented index to ``target_folder`` with one file per bucket."""
    with open_index(spark, folder) as source, open_index(
        spark, target_folder, buckets
    ) as target:
        target.add(spark.table(source.table))
