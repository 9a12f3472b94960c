"""Fingerprint the upstream sources of persisted stages so that stale stages can be detected.

A source (origin) is any input that a study does not recompute automatically: a source table, a text
feed, a saved model, or a stage that is pinned or was written by another job. A stage's manifest
records the fingerprint of every source it depends on, directly or transitively.
"""

import hashlib
import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from wildgrid.sources import feeds, files, tables

TABLE = "table"
FEED = "feed"
MODEL = "model"
STAGE = "stage"

# Fingerprints keyed by "<kind>:<name>"; None if the source does not exist.
Inputs = dict[str, str | None]


def digest(content: object) -> str:
    """Return a truncated SHA-256 hash of a JSON-serialisable value."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()[:20]


class SourceFingerprints:
    """Computes and caches the current fingerprints of a study's sources."""

    def __init__(
        self,
        spark: SparkSession,
        table_paths: Mapping[str, str],
        feeds_dir: str | None,
        work_dir: str,
    ):
        self._spark = spark
        self._table_paths = table_paths
        self._feeds_dir = feeds_dir
        self._work_dir = work_dir
        self._known: Inputs = {}

    def identify(self, kind: str, name: str, refresh: bool = False) -> Inputs:
        """Return ``{key: fingerprint}`` for a source; set ``refresh`` if it was just written."""
        key = f"{kind}:{name}"
        if refresh:
            self._known[key] = self._look_up(kind, name)
        elif key not in self._known:
            self._known.setdefault(key, self._look_up(kind, name))
        return {key: self._known[key]}

    def changed(self, recorded: Inputs) -> list[str]:
        """Return the keys whose fingerprints changed, ignoring unconfigured tables and feeds."""

        def has_changed(key: str) -> bool:
            kind, _, name = key.partition(":")
            is_configured = {
                TABLE: name in self._table_paths,
                FEED: bool(self._feeds_dir),
            }
            return (
                is_configured.get(kind, True)
                and self.identify(kind, name)[key] != recorded[key]
            )

        return sorted(filter(has_changed, recorded))

    def _look_up(self, kind: str, name: str) -> str | None:
        spark = self._spark
        path = f"{self._work_dir}/{name}"
        if kind == STAGE:
            return (tables.read_manifest(spark, path) or {}).get("origin")
        if kind == MODEL:
            return (
                digest(files.read_text(spark, path))
                if files.exists(spark, path)
                else None
            )
        if kind == TABLE:
            return digest(files.get_file_fingerprints(spark, self._table_paths[name]))
        if self._feeds_dir:
            return digest(
                files.get_file_fingerprints(
                    spark, feeds.get_feed_glob(self._feeds_dir, name)
                )
            )
        return None
