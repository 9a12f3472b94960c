"""Test that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import importlib
import inspect

import pytest

from tests.helpers import assert_same_rows, recorded
from wildgrid.plans import (
    ecoregions,
    features,
    ingest,
    layers,
    macro_grid,
    points,
    routes,
    screening,
    sites,
    vegetation,
)

FROM_SOURCE_TABLES = [
    ingest.merge_occurrences,
    ingest.occurrence_reject_audit,
    ingest.species_zero_fill,
    ingest.target_species_table,
    points.top_species,
    points.project_points,
    points.grid_cells_lonlat,
    vegetation.ndvi_agreement,
    vegetation.ndvi_composite,
    vegetation.ndvi_mosaic,
    vegetation.ndvi_resample,
    vegetation.scene_cloud_summary,
    layers.clip_raster_stack,
    layers.derive_slope_aspect,
    layers.distance_to_water,
    layers.raster_alignment_report,
    layers.raster_value_stats,
    layers.water_mask,
    ecoregions.ecoregion_species_summary,
    ecoregions.ecoregion_zonal_stats,
    ecoregions.polygon_measures,
    ecoregions.simplify_ecoregions,
    features.class_balance,
    macro_grid.fishnet_cells,
    routes.corridor_pixels,
    routes.corridor_sightings,
    sites.site_terrain_grid,
]

FROM_STORED_STAGES = [
    ingest.validate_merged_occurrences,
    ingest.validate_occurrence_interim,
    ingest.validate_zero_fill,
    points.grid_summary_150m,
    layers.predictor_stack,
    ecoregions.points_with_ecoregion,
    features.feature_matrix,
    features.verify_feature_matrix,
    features.clean_training_rows,
    features.species_habitat_profile,
    screening.spatial_blocks,
    screening.predictor_roc_auc,
    screening.predictor_average_precision,
    screening.envelope_classification_report,
    macro_grid.fishnet_species_presence,
    macro_grid.macro_grid_features,
    routes.corridor_threshold_acres,
    routes.corridor_landscape_summary,
    sites.site_band_acres,
]


def check(job, duck, spark, *dirs):
    sql_module = importlib.import_module(f"{inspect.getmodule(job).__name__}_sql")
    with recorded(spark) as activity:
        assert_same_rows(
            job(spark, *dirs), duck.sql(getattr(sql_module, job.__name__.upper()))
        )
    assert "Physical Plan" in activity.plans()
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in activity.plans()


@pytest.mark.parametrize("job", FROM_SOURCE_TABLES)
def test_job_on_source_tables_matches_sql(job, spark, data_dir, duck):
    check(job, duck, spark, data_dir)


@pytest.mark.parametrize("job", FROM_STORED_STAGES)
def test_job_on_stored_stages_matches_sql(
    job, spark, data_dir, work_dir, duck, as_if_large
):
    check(job, duck, spark, data_dir, work_dir)
