"""Helpers for building small test inputs and comparing results."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wildgrid.functions.pixels import RasterGrid
from wildgrid.sources.tables import SCHEMAS

FRAME = RasterGrid("EPSG:5070", -1_400_000.0, 1_150_000.0, 30.0, 4096, 3072)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each source table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        if (path := Path(data_dir) / f"{name}.parquet").exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def write_tables(
    output_dir: Path, base_dir: str | None = None, **tables: list[dict]
) -> str:
    """Write the given tables to ``output_dir`` and symlink the rest from ``base_dir``, if set."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        if name in tables:
            pq.write_table(
                arrow_table(name, tables[name]), output_dir / f"{name}.parquet"
            )
        elif base_dir:
            (output_dir / f"{name}.parquet").symlink_to(f"{base_dir}/{name}.parquet")
    return str(output_dir)


def to_pandas(result) -> pd.DataFrame:
    """Convert a Spark, DuckDB, Arrow or pandas result to a pandas DataFrame."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.to_arrow_table()
    return result.to_pandas() if isinstance(result, pa.Table) else result


def assert_same_rows(actual, expected) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""

    def sort_rows(result) -> pd.DataFrame:
        pdf = to_pandas(result)
        sort_columns = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
        return pdf.loc[pdf.round(4).sort_values(sort_columns).index].reset_index(
            drop=True
        )

    pd.testing.assert_frame_equal(
        sort_rows(actual), sort_rows(expected), check_dtype=False, rtol=1e-10, atol=1e-7
    )


class SparkEventLog(list):
    """Spark event log entries captured during a ``recorded`` block."""

    def plans(self) -> str:
        """Return all executed physical plans, including writes and intermediate tables."""
        return "".join(event.get("physicalPlanDescription", "") for event in self)

    def by_stage(self, metric_group: str, metric: str) -> list[list[int]]:
        """Return the per-task values of a metric, grouped by stage."""
        values_by_stage = {}
        for event in self:
            if "Task Metrics" in event:
                value = event["Task Metrics"][metric_group][metric]
                values_by_stage.setdefault(event["Stage ID"], []).append(value)
        return list(values_by_stage.values())

    def rows_scanned(self) -> int:
        """Return the total number of rows read from files across all tasks."""
        return sum(map(sum, self.by_stage("Input Metrics", "Records Read")))

    def bytes_shuffled(self) -> int:
        """Return the total shuffle bytes written across all tasks."""
        return sum(
            map(sum, self.by_stage("Shuffle Write Metrics", "Shuffle Bytes Written"))
        )


@contextmanager
def recorded(spark: SparkSession) -> Iterator[SparkEventLog]:
    """Capture the Spark events emitted in the block. The yielded log is populated on exit."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).iterdir()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    events = SparkEventLog()
    listener_bus.waitUntilEmpty(60_000)
    start_offset = log_path.stat().st_size
    yield events
    listener_bus.waitUntilEmpty(60_000)
    with log_path.open("rb") as log_file:
        log_file.seek(start_offset)
        events += (
            json.loads(x)
            for x in log_file
            if x.startswith(b'{"Event"') and x[-1:] == b"\n"
        )


def ring(*points: tuple[float, float]) -> list[dict]:
    """Build a closed ring from the given points."""
    return [{"x": float(x), "y": float(y)} for x, y in (*points, points[0])]


def box(west: float, south: float, east: float, north: float) -> list[dict]:
    """Build a closed counterclockwise ring for a bounding box."""
    return ring((west, south), (east, south), (east, north), (west, north))


def coordinates(vertices) -> np.ndarray:
    """Convert vertices to an array of ``(x, y)`` rows."""
    return np.array([(vertex["x"], vertex["y"]) for vertex in vertices])


def points_in_polygon(rings, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Run a brute-force point-in-polygon test (even-odd rule), counting the boundary as inside."""
    inside = np.zeros(len(x), bool)
    on_boundary = np.zeros(len(x), bool)
    for vertices in map(coordinates, rings):
        for (x1, y1), (x2, y2) in zip(vertices, vertices[1:]):
            in_bbox = (
                (min(x1, x2) <= x)
                & (x <= max(x1, x2))
                & (min(y1, y2) <= y)
                & (y <= max(y1, y2))
            )
            on_boundary |= in_bbox & ((x2 - x1) * (y - y1) == (y2 - y1) * (x - x1))
            if y1 != y2:
                inside ^= ((y1 > y) != (y2 > y)) & (
                    x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
                )
    return inside | on_boundary


def distance_to_line(line: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute each point's distance to a polyline of ``(x, y)`` rows by brute force."""
    min_distance = np.hypot(x - line[0, 0], y - line[0, 1])
    for (x1, y1), (dx, dy) in zip(line, np.diff(line, axis=0)):
        t = np.clip(((x - x1) * dx + (y - y1) * dy) / (dx**2 + dy**2 or 1), 0, 1)
        min_distance = np.minimum(
            min_distance, np.hypot(x - x1 - t * dx, y - y1 - t * dy)
        )
    return min_distance


def flood_fill(
    cells: set[tuple[int, int]], diagonal: bool
) -> list[set[tuple[int, int]]]:
    """Find the connected components of a set of ``(col, row)`` cells by brute force."""
    offsets = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if diagonal or i * j == 0]
    unvisited, components = set(cells), []
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                (col + i, row + j) for col, row in frontier for i, j in offsets
            } & unvisited
            unvisited -= frontier
        components.append(component)
    return components


def pairwise_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute AUC as the fraction of correctly ranked presence-absence pairs; ties count half."""
    difference = scores[labels == 1, None] - scores[labels == 0]
    return float((np.sign(difference).mean() + 1) / 2)


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute average precision by brute force, using each presence's score as a threshold."""
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )
