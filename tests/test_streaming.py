"""Incremental jobs match the batch result regardless of input order, batching or restarts."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.helpers import arrow_table, assert_same_rows, recorded
from wildgrid.plans import points_sql, sites, vegetation_sql
from wildgrid.sources import files
from wildgrid.sources.snapshots import SnapshotTable
from wildgrid.streaming import maps, records, records_sql


class Feed:
    """A source table randomly split into three parts to write to a streaming input directory."""

    def __init__(self, data_dir: str, name: str, root: Path):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        permutation = np.random.default_rng(13).permutation(len(table))
        self.parts = [table.take(indices) for indices in np.array_split(permutation, 3)]
        self.folder = root / name
        self.folder.mkdir()
        self.path = str(self.folder)

    def deliver(self, *part_indices: int) -> str:
        for index in part_indices:
            file_path = self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(self.parts[index], file_path)
        return str(file_path)


def simulate_crash_before_commit(output: Path) -> None:
    """Delete the last checkpoint commit, as if the job had crashed after writing that batch."""
    commits_dir = output / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


def run_with_restart(job, feeds: list[Feed], output: Path, later=(1, 2, 0)):
    for feed in feeds:
        feed.deliver(0)
    job()
    simulate_crash_before_commit(output)
    for feed in feeds:
        feed.deliver(*later)
    return job()


def test_occurrence_points(spark, data_dir, duck, tmp_path):
    reports = Feed(data_dir, "occurrence_reports", tmp_path)
    output = tmp_path / "out"
    result = run_with_restart(
        lambda: records.stream_occurrence_points(spark, reports.path, str(output), 2),
        [reports],
        output,
    )
    assert_same_rows(result, duck.sql(records_sql.REPORT_VERSION_POINTS))


def test_checklist_zero_fill(spark, data_dir, duck, tmp_path):
    feeds = [Feed(data_dir, name, tmp_path) for name in ("checklists", "sightings")]
    paths = [feed.path for feed in feeds]
    output = tmp_path / "out"
    result = run_with_restart(
        lambda: records.stream_checklist_zero_fill(spark, *paths, str(output), 2),
        feeds,
        output,
    )
    assert_same_rows(result, duck.sql(records_sql.DISTINCT_ZERO_FILL))


def test_grid_summary(spark, data_dir, duck, tmp_path):
    feeds = [
        Feed(data_dir, name, tmp_path) for name in ("sightings", "occurrence_reports")
    ]
    paths = [feed.path for feed in feeds]
    output = tmp_path / "out"
    result = run_with_restart(
        lambda: records.stream_grid_summary(spark, data_dir, *paths, str(output), 1),
        feeds,
        output,
        later=(1, 2),
    )
    assert_same_rows(result, duck.sql(points_sql.GRID_SUMMARY_150M))


def test_grid_summary_batch_scans_only_referenced_checklists(spark, tmp_path):
    def write_batch(table_name: str, file_name: str, rows: list[dict]) -> str:
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(arrow_table(table_name, rows), table_dir / file_name)
        return str(table_dir)

    def make_checklist(event_id: int) -> dict:
        return {
            "sampling_event_identifier": f"S{event_id}",
            "latitude": "32",
            "longitude": "-110",
        }

    def run_stream() -> tuple[int, int]:
        with recorded(spark) as activity:
            cells = records.stream_grid_summary(
                spark, str(tmp_path), *paths, f"{tmp_path}/out"
            )
        return (
            sum(cell.total_individuals for cell in cells.collect()),
            activity.rows_scanned(),
        )

    for start in range(10_000, 20_000, 1000):
        write_batch(
            "checklists", str(start), [*map(make_checklist, range(start, start + 1000))]
        )
    sighting = {"scientific_name": "Calypte anna", "observation_count": "2"}
    report = {
        "event_date": "2020-05-01",
        "decimal_latitude": "32",
        "decimal_longitude": "-110",
    }
    paths = (
        write_batch(
            "sightings",
            "first",
            [make_checklist(i) | sighting for i in (19_005, 19_950)],
        ),
        write_batch("occurrence_reports", "first", []),
    )
    bird_count, rows_scanned = run_stream()
    assert bird_count == 4 and rows_scanned < 1100
    write_batch("occurrence_reports", "second", [report | sighting])
    bird_count, rows_scanned = run_stream()
    assert bird_count == 5 and rows_scanned < 100


def test_ndvi_composite(spark, data_dir, duck, tmp_path):
    scenes = Feed(data_dir, "scene_blocks", tmp_path)
    output = tmp_path / "out"
    result = run_with_restart(
        lambda: maps.stream_ndvi_composite(
            spark, data_dir, scenes.path, str(output), 2
        ),
        [scenes],
        output,
    )
    assert_same_rows(result, duck.sql(vegetation_sql.NDVI_COMPOSITE))


def test_site_risk(spark, data_dir, work_dir, tmp_path):
    requests = Feed(data_dir, "site_requests", tmp_path)
    output = tmp_path / "out"
    result = run_with_restart(
        lambda: maps.stream_site_risk(
            spark, data_dir, requests.path, str(output), work_dir, 2
        ),
        [requests],
        output,
    )
    assert_same_rows(result, sites.site_risk_acreage(spark, data_dir, work_dir))


def test_upsert_is_order_independent_and_idempotent(spark, data_dir, duck, tmp_path):
    reports = Feed(data_dir, "occurrence_reports", tmp_path)
    for index in (2, 0, 1, 2):
        result = records.occurrence_upsert(
            spark, reports.deliver(index), str(tmp_path / "out")
        )
    assert_same_rows(result, duck.sql(records_sql.LATEST_CLEAN_REPORTS))


def test_upsert_is_atomic_and_stale_update_does_not_restore_withdrawn_record(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")

    def upsert(year, latitude):
        version = {"record_id": 1, "modified_at": datetime(year, 1, 1, tzinfo=UTC)}
        values = {
            "event_date": "2020",
            "decimal_latitude": latitude,
            "decimal_longitude": "-110",
        }
        pq.write_table(
            arrow_table("occurrence_reports", [version | values]), tmp_path / f"{year}"
        )
        result = records.occurrence_upsert(spark, str(tmp_path / f"{year}"), output)
        return [row.decimal_latitude for row in result.collect()]

    def fail_publish(*_):
        raise OSError("stopped before the snapshot was published")

    assert upsert(2021, "31") == [31]
    with monkeypatch.context() as patcher, pytest.raises(OSError, match="stopped"):
        patcher.setattr(files, "publish_text", fail_publish)
        upsert(2022, "32")
    assert (
        records.get_latest_reports_table(spark, output).read().first().decimal_latitude
        == 31
    )
    assert upsert(2024, "unknown") == []
    assert upsert(2023, "33") == []
    assert upsert(2025, "35") == [35]


def count_stored_rows(table_dir: Path) -> int:
    return sum(
        pq.read_metadata(part).num_rows for part in table_dir.glob("data/*/part-*")
    )


def test_merge_cost_scales_with_batch_size(spark, tmp_path):
    def open_table():
        return SnapshotTable(spark, str(tmp_path), "id bigint", DataFrame.distinct)

    open_table().merge(spark.range(0, 200_000, 2))
    open_table().merge(spark.range(0, 200_000, 2001))
    assert count_stored_rows(tmp_path) == 100_000 + 100
    for start in range(1, 24, 2):
        open_table().merge(spark.range(start, 200_000, 2000))
    assert count_stored_rows(tmp_path) <= 100_000 + 13 * 100 * np.log2(13)
    result = open_table().read()
    assert len({Path(part).parent for part in result.inputFiles()}) <= 7
    merged_ids = {n for start in range(1, 24, 2) for n in range(start, 200_000, 2000)}
    assert result.count() == len(
        {*range(0, 200_000, 2), *range(0, 200_000, 2001), *merged_ids}
    )


def test_snapshot_table_skips_replayed_batches_and_cleans_up_only_its_own_files(
    spark, tmp_path
):
    def open_table():
        return SnapshotTable(
            spark, str(tmp_path), "id bigint", lambda df: df.coalesce(1)
        )

    open_table().merge(spark.range(1))
    (previous_run_dir,) = tmp_path.glob("data/*")
    table = open_table()
    for batch_id in (0, 1, 2, 2, 3):
        table.merge(spark.range(1), batch_id)
    assert table.read().count() == 5
    active_dirs = {Path(part).parent.name for part in table.read().inputFiles()}
    assert {path.name for path in tmp_path.glob("data/*")} - active_dirs == {
        previous_run_dir.name
    }
