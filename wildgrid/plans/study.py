"""Access to a study's source tables and derived stages, with dependency tracking."""

import copy
import logging
import threading
from collections.abc import Callable
from dataclasses import asdict, dataclass, fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import BLOCK_SIDE, NODATA, RasterGrid
from wildgrid.plans.origins import (
    FEED,
    STAGE,
    TABLE,
    Inputs,
    SourceFingerprints,
    digest,
)
from wildgrid.session import map_concurrently, limit_arrow_batches
from wildgrid.sources import feeds, tables
from wildgrid.sources.scratch import new_scratch_path
from wildgrid.sources.sheets import SHEET_COLUMN, Area, repartition_by_sheet

log = logging.getLogger(__name__)

Value = TypeVar("Value")

# The layers whose headers jobs rely on.
FRAMED_LAYERS = ("elevation", "slope", "aspect", "ndvi")


@dataclass(frozen=True)
class Stage:
    """A derived table that a study can materialise.

    For a raster, ``grid`` names the source layer whose grid it shares. A ``pinned`` stage is not
    invalidated when its inputs change.
    """

    folder: str
    build: Callable[["Study"], DataFrame]
    grid: str | None = None
    partition_by: tuple[str, ...] = ()
    pinned: bool = False

    def rows(self, study: "Study") -> DataFrame:
        """Return ``study.rows(self)``; this method can be passed to ``Study.prepare``."""
        return study.rows(self)


def stage(
    folder: str, grid: str | None = None, partition_by: tuple[str, ...] = ()
) -> Callable[[Callable[["Study"], DataFrame]], Stage]:
    """Define a stage that is built by the decorated function."""
    return lambda build: Stage(folder, build, grid, partition_by)


class Study:
    """Per-job access to a study's source tables and stages.

    A stage is read from ``work_dir`` if it is complete and its inputs are unchanged. Otherwise it
    is rebuilt from the tables in ``data_dir``, or an error is raised if that is not set. If
    ``feeds_dir`` is set, the bird feeds are read from its text files rather than from their tables.
    ``path_overrides`` overrides the paths of individual source tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None,
        work_dir: str | None = None,
        feeds_dir: str | None = None,
        **path_overrides: str | None,
    ):
        limit_arrow_batches(spark)
        self.spark = spark
        self.work_dir = work_dir or new_scratch_path(spark)
        self.feeds_dir = feeds_dir
        self._tables = {
            name: f"{data_dir}/{name}.parquet" for name in tables.SCHEMAS if data_dir
        }
        self._tables |= {name: path for name, path in path_overrides.items() if path}
        self._origins = SourceFingerprints(
            spark, self._tables, feeds_dir, self.work_dir
        )
        self._inputs: Inputs = {}
        self._kept: set[Stage] = set()
        self._values: dict[Any, tuple[Any, Inputs]] = {}
        self._locks: dict[Any, threading.Lock] = {}

    def path(self, folder: str) -> str:
        """Return the path of an output folder under ``work_dir``."""
        return f"{self.work_dir}/{folder}"

    def depend_on(self, kind: str, name: str, anew: bool = False) -> str | None:
        """Record a dependency of the stage being built and return the dependency's fingerprint."""
        fingerprints = self._origins.identify(kind, name, anew)
        self._inputs |= fingerprints
        return fingerprints.popitem()[1]

    def table(self, name: str) -> DataFrame:
        """Read a source table and record it as a dependency."""
        if name in feeds.FEED_HEADERS:
            self.depend_on(FEED, name)
            if self.feeds_dir:
                feed_args = self.spark, feeds.get_feed_glob(self.feeds_dir, name), name
                return self._shared(
                    name, lambda: (feeds.materialise_feed(*feed_args), {})
                )
        if name not in self._tables:
            raise tables.MissingDataError(
                f"A stage in {self.work_dir} is missing or out of date; run full_rebuild first."
            )
        self.depend_on(TABLE, name)
        return self.spark.read.schema(tables.SCHEMAS[name]).parquet(self._tables[name])

    def frame(self, layer: str | Stage) -> RasterGrid:
        """Return the grid of a source layer or raster stage, even if the stage is not yet stored."""
        if isinstance(layer, Stage):
            manifest = self._current_manifest(layer)
            return (
                RasterGrid(**manifest["header"]["frame"])
                if manifest
                else self.frame(layer.grid)
            )
        grids = self.once(_source_frames)
        if layer not in grids:
            raise tables.MissingDataError(
                f"raster_layers has no header for the layer '{layer}'."
            )
        return grids[layer]

    def has(self, stage: Stage) -> bool:
        """Return whether a stage is fully written and up to date."""
        return self._current_manifest(stage) is not None

    def keep(self, *stages: Stage) -> None:
        """Mark stages to be materialised on first access, so multiple steps can reuse them."""
        self._kept.update(stages)

    def rows(self, stage: Stage, area: Area | None = None) -> DataFrame:
        """Read a stage via ``stored`` if current or marked by ``keep``, else return a lazy plan."""
        if stage in self._kept or self.has(stage):
            return self.stored(stage, area)
        return area.near(stage.build(self)) if area else stage.build(self)

    def stored(self, stage: Stage, area: Area | None = None) -> DataFrame:
        """Read a stored stage, optionally pruning a raster to the blocks around ``area``.

        A missing, corrupt or stale stage is built first.
        """

        def read_or_build() -> tuple[DataFrame, Inputs]:
            if manifest := self._current_manifest(stage):
                df = tables.read_folder(self.spark, self.path(stage.folder))
                return df, manifest.get("inputs", {})
            return self._write(stage)

        df = self._shared(stage, read_or_build)
        self.depend_on(STAGE, stage.folder)
        return (area.near(df) if area else df).drop(SHEET_COLUMN)

    def replace(self, stage: Stage) -> DataFrame:
        """Rebuild a stage, overwrite any existing output and return the stored rows."""
        self._values[stage] = self._write(stage)
        return self.stored(stage)

    def once(self, compute: Callable[["Study"], Value]) -> Value:
        """Compute and cache a value shared by several job steps, such as an index or a model."""
        return self._shared(compute, lambda: self._traced(compute))

    def prepare(self, *dependencies: Stage | Callable[["Study"], Any]) -> list[Any]:
        """Load or build stages and cached values concurrently to improve cluster utilisation."""
        return map_concurrently(
            self.spark,
            lambda dep: self.stored(dep) if isinstance(dep, Stage) else self.once(dep),
            dependencies,
        )

    def _shared(self, key: Any, factory: Callable[[], tuple[Value, Inputs]]) -> Value:
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._values:
                self._values[key] = factory()
        value, inputs = self._values[key]
        self._inputs |= inputs
        return value

    def _traced(self, compute: Callable[["Study"], Value]) -> tuple[Value, Inputs]:
        """Return a computed value and its dependencies, tracked on a shallow copy of the study."""
        scoped_study = copy.copy(self)
        scoped_study._inputs = {}
        return compute(scoped_study), scoped_study._inputs

    def _current_manifest(self, stage: Stage) -> dict | None:
        self.depend_on(STAGE, stage.folder)
        manifest = tables.read_manifest(self.spark, self.path(stage.folder))
        if manifest and (changed := self._origins.changed(manifest.get("inputs", {}))):
            log.info("%s is out of date: %s changed", stage.folder, ", ".join(changed))
            return None
        return manifest

    def _write(self, stage: Stage) -> tuple[DataFrame, Inputs]:
        df, inputs = self._traced(stage.build)
        partition_cols = stage.partition_by
        metadata = (
            {"origin": digest(inputs)}
            if stage.pinned
            else {"origin": None, "inputs": inputs}
        )
        if stage.grid:
            grid = asdict(self.frame(stage.grid))
            metadata["header"] = {
                "frame": grid,
                "block_side": BLOCK_SIDE,
                "nodata": NODATA,
            }
            df = repartition_by_sheet(df, partition_cols)
            partition_cols = (*partition_cols, SHEET_COLUMN)
        written_df = tables.write_folder(
            df, self.path(stage.folder), partition_cols, **metadata
        )
        self.depend_on(STAGE, stage.folder, anew=True)
        log.info("Wrote %s", self.path(stage.folder))
        return written_df, metadata.get("inputs", {})


def _source_frames(study: Study) -> dict[str, RasterGrid]:
    headers = study.table("raster_layers").filter(F.col("layer").isin(*FRAMED_LAYERS))
    names = [field.name for field in fields(RasterGrid)]
    return {
        layer: RasterGrid(*values)
        for layer, *values in headers.select("layer", *names).collect()
    }
