"""Test column pruning, filter pushdown and isolation of trial runs from stored stages."""

import re

import pytest

from wildgrid.plans import ecoregions, features, ingest, layers, points, routes
from wildgrid.plans.study import Study


def get_file_scans(df) -> list[str]:
    """Return the FileScan lines of the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line]


def get_scanned_columns(df) -> set[str]:
    outputs = (
        re.search(r"FileScan \w+ \[(.*?)\]", scan)[1] for scan in get_file_scans(df)
    )
    return {name for output in outputs for name in re.findall(r"(\w+)#", output)}


def test_top_species_prunes_comment_and_location_columns(spark, tiny_dir):
    scanned_columns = get_scanned_columns(points.top_species(spark, tiny_dir))
    assert "observation_count" in scanned_columns
    assert not scanned_columns & {
        "species_comments",
        "trip_comments",
        "occurrence_remarks",
        "latitude",
    }


def test_alignment_report_prunes_pixels_column(spark, tiny_dir):
    scanned_columns = get_scanned_columns(
        layers.raster_alignment_report(spark, tiny_dir)
    )
    assert "block_col" in scanned_columns and "pixels" not in scanned_columns


def test_species_filter_is_pushed_down(spark, tiny_dir):
    scans = get_file_scans(ingest.species_zero_fill(spark, tiny_dir))
    assert any("PushedFilters: [In(scientific_name" in scan for scan in scans)


def test_tiles_outside_corridors_are_filtered_before_mosaicking(spark, tiny_dir):
    df = routes.corridor_threshold_acres(spark, tiny_dir)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("LeftSemi")


@pytest.mark.parametrize(
    "module, job, stage",
    [
        (ecoregions, ecoregions.points_with_ecoregion, ecoregions.tagged),
        (features, features.feature_matrix, features.matrix),
    ],
)
def test_trial_run_does_not_overwrite_stored_stage(
    module, job, stage, spark, data_dir, work_dir, monkeypatch
):
    monkeypatch.setattr(module, "TRIAL_POINTS", 500)
    assert 500 <= job(spark, data_dir, work_dir, trial=True).count() < 600
    assert Study(spark, data_dir, work_dir).stored(stage).count() > 20_000
