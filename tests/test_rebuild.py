"""End-to-end tests of the full rebuild: row counts, restarts, scratch storage and the CLI."""

import json
import os
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from wildgrid import cli
from wildgrid.plans import (
    features_sql,
    ingest_sql,
    layers_sql,
    macro_grid_sql,
    vegetation_sql,
)
from wildgrid.plans.rebuild import full_rebuild
from wildgrid.sources import scratch
from wildgrid.sources.tables import MANIFEST_FILENAME


def get_manifest_mtimes(root_dir) -> dict[str, int]:
    manifest_paths = Path(root_dir).rglob(MANIFEST_FILENAME)
    return {
        os.path.relpath(path.parent, root_dir): path.stat().st_mtime_ns
        for path in manifest_paths
    }


def test_rerun_reuses_all_stages_and_reports_row_counts(
    spark, data_dir, work_dir, duck
):
    mtimes_before = get_manifest_mtimes(work_dir)
    counts = dict(full_rebuild(spark, data_dir, work_dir).collect())
    assert get_manifest_mtimes(work_dir) == mtimes_before and len(counts) == 17

    def count_rows(query):
        return len(duck.sql(query))

    assert counts["checklist_zero_fill"] == count_rows(ingest_sql.CHECKLIST_ZERO_FILL)
    assert (
        counts["merge_occurrences"]
        == counts["project_points"]
        == count_rows(ingest_sql.MERGE_OCCURRENCES)
    )
    assert counts["clip_raster_stack"] == count_rows(layers_sql.CLIP_RASTER_STACK)
    assert (
        counts["ndvi_resample"]
        == counts["distance_to_water"]
        == count_rows(vegetation_sql.NDVI_RESAMPLE)
    )
    assert counts["feature_matrix"] == count_rows(features_sql.FEATURE_MATRIX)
    assert counts["suitability_rasters"] == 3 * count_rows(layers_sql.PREDICTOR_STACK)
    assert counts["macro_grid_suitability"] == count_rows(
        macro_grid_sql.MACRO_GRID_FEATURES
    )
    assert (counts["train_continuous_models"], counts["train_macro_grid_model"]) == (
        3,
        1,
    )
    assert counts["habitat_impact_report"] == 4 * counts["route_corridors"]


def test_restart_rebuilds_only_corrupt_stages(spark, data_dir, work_dir, tmp_path):
    expected = dict(full_rebuild(spark, data_dir, work_dir).collect())
    restart_dir = shutil.copytree(work_dir, tmp_path / "stopped")
    (restart_dir / "features/matrix" / MANIFEST_FILENAME).unlink()
    next((restart_dir / "rasters/ndvi_mosaic").rglob("part-*")).unlink()
    mtimes_before = get_manifest_mtimes(restart_dir)
    assert dict(full_rebuild(spark, data_dir, str(restart_dir)).collect()) == expected
    rebuilt_stages = {
        stage
        for stage, mtime in get_manifest_mtimes(restart_dir).items()
        if mtime != mtimes_before.get(stage)
    }
    assert rebuilt_stages == {"features/matrix", "rasters/ndvi_mosaic"}


def test_boundary_layer_dissolves_shared_state_border(work_dir, duck):
    part_files = Path(work_dir, "maps/study_region").glob("part-*")
    features = [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]
    state_polygons = duck.sql("FROM state_boundaries WHERE statefp IN ('04', '35')")
    assert len(features) == len(state_polygons) - 1
    assert all(len(feature["geometry"]["coordinates"]) == 1 for feature in features)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (part_file,) = scratch.materialise(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in part_file


def test_cluster_without_checkpoint_dir_raises():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_fallback_folder(fake_context)


def test_cli_runs_job(spark, tiny_dir, capsys, tmp_path):
    cli.main(["top_species", tiny_dir, "--show", "3", "--save", f"{tmp_path}/top"])
    assert spark.read.parquet(f"{tmp_path}/top").count() == 10
    assert "total_sightings" in capsys.readouterr().out


def test_cli_exposes_job_parameters_as_typed_arguments():
    parser = cli.build_parser()
    training_args = parser.parse_args(
        ["train_terrain_model", "tables", "--work-dir", "w", "--trees", "50"]
    )
    assert (training_args.data_dir, training_args.work_dir, training_args.trees) == (
        "tables",
        "w",
        50,
    )
    assert parser.parse_args(["feature_matrix", "tables", "--trial"]).trial
    assert not parser.parse_args(["feature_matrix", "tables"]).trial
    site_args = parser.parse_args(
        ["assess_site", "32.2", "-110.9", "2.5", "tables", "w", "out"]
    )
    assert (site_args.latitude, site_args.longitude, site_args.output_dir) == (
        32.2,
        -110.9,
        "out",
    )
    assert "full_rebuild" in parser.format_help()
