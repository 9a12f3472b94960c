"""A merge-on-read Parquet table with atomic snapshot commits."""

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from wildgrid.sources import files
from wildgrid.sources.tables import create_small_table

# Compact a data directory with all newer ones once they total this many times its size.
COMPACTION_FACTOR = 3


class SnapshotTable:
    """A table of change directories, with versioned snapshots listing active ones and their sizes.

    ``fold`` reduces raw or previously reduced rows to the table's rows, such as the latest version
    or the totals per key. A merge writes only its changes and then commits the next snapshot, so
    its cost scales with the input batch and an interrupted merge leaves the table unchanged.
    Size-tiered compaction keeps the directory count and write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fold = fold
        self._written: set[str] = set()

    def read(self) -> DataFrame:
        """Read the table at its latest snapshot."""
        return self._folded(list(self._latest()["folders"]))

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge changes, skipping a replayed micro-batch if ``batch_id`` is already committed."""
        base_snapshot = self._latest()
        if batch_id is not None and batch_id <= base_snapshot["batch_id"]:
            return
        new_snapshot = {
            "version": base_snapshot["version"] + 1,
            "batch_id": base_snapshot["batch_id"] if batch_id is None else batch_id,
            "folders": self._compacted(
                base_snapshot["folders"] | self._write(self.fold(changes_df))
            ),
        }
        snapshot_path = f"{self.path}/snapshots/{new_snapshot['version']:012d}.json"
        files.publish_text(self.spark, snapshot_path, json.dumps(new_snapshot))
        # Delete only directories this instance wrote that neither of the last two snapshots lists.
        for folder in self._written - {
            *base_snapshot["folders"],
            *new_snapshot["folders"],
        }:
            files.remove(self.spark, f"{self.path}/{folder}")
            self._written.remove(folder)

    def _latest(self) -> dict:
        if snapshot_paths := files.glob_paths(
            self.spark, f"{self.path}/snapshots/*.json"
        ):
            return json.loads(files.read_text(self.spark, snapshot_paths[-1]))
        return {"version": 0, "batch_id": -1, "folders": {}}

    def _folded(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_small_table(self.spark, [], self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )
        return self.fold(df) if len(folders) > 1 else df

    def _compacted(self, folder_sizes: Mapping[str, int]) -> Mapping[str, int]:
        names = list(folder_sizes)
        sizes = list(folder_sizes.values())
        for start, size in enumerate(sizes[:-1]):
            if sum(sizes[start + 1 :]) >= COMPACTION_FACTOR * size:
                return dict(zip(names[:start], sizes)) | self._write(
                    self._folded(names[start:])
                )
        return folder_sizes

    def _write(self, df: DataFrame) -> dict[str, int]:
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        self._written.add(folder)
        return {folder: files.get_disk_usage(self.spark, f"{self.path}/{folder}")[1]}
