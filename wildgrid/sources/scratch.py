"""Scratch storage in a shared directory, so intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from wildgrid.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_roots: WeakKeyDictionary[SparkContext, dict[str | None, str]] = WeakKeyDictionary()
_roots_lock = threading.Lock()


def get_fallback_folder(sc: SparkContext) -> str:
    """Return the scratch location to use when ``spark.checkpoint.dir`` is unset.

    Prefers the context's checkpoint directory. The local temp directory is only used in local mode.
    """
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith(("local[", "local-cluster[")):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
    )


def get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that setting out.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    with _roots_lock:
        roots = _roots.setdefault(sc, {})
        if shared_dir not in roots:
            roots[shared_dir] = files.create_temp_folder(
                spark, shared_dir or get_fallback_folder(sc)
            )
        return roots[shared_dir]


def enable_checkpoints(spark: SparkSession) -> None:
    """Ensure a reliable checkpoint directory is set so iterative learners can truncate lineage."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{get_scratch_root(spark)}/{uuid.uuid4().hex}"


def materialise(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, optionally in another session.

    This truncates the lineage and gives Spark accurate size statistics, so a later join
    broadcasts the result if it is under the session's threshold and shuffles it otherwise.
    """
    spark = session or df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
