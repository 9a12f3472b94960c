"""Run the full study pipeline from one entry point, resuming where an earlier run stopped."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.models import validation
from wildgrid.plans import (
    ecoregions,
    features,
    impacts,
    ingest,
    layers,
    macro_grid,
    points,
    routes,
    suitability,
    training,
    vegetation,
)
from wildgrid.plans.study import Stage, Study, stage

__all__ = ["full_rebuild"]


@stage("reports/continuous_models")
def continuous_ratings(study: Study) -> DataFrame:
    """Evaluate the pixel models on held-out records, training any that are not saved yet."""
    return validation.evaluate_trials(
        training.CONTINUOUS_FAMILY.trials(study), training.SPECIES_KEY
    )


@stage("reports/macro_grid_model")
def cell_rating(study: Study) -> DataFrame:
    """Evaluate the cell model on held-out cells, training it if it is not saved yet."""
    return macro_grid.evaluate_cell_model(macro_grid.CELL_MODEL.trials(study))


# Stages within a phase depend only on earlier phases, so they run concurrently.
PHASES: tuple[dict[str, Stage], ...] = (
    {
        "occurrence_ingest": ingest.cleaned_reports,
        "checklist_zero_fill": ingest.zero_filled,
        "clip_raster_stack": layers.clipped_terrain,
        "ndvi_mosaic": vegetation.mosaic,
        "distance_to_water": layers.water_distance,
    },
    {"merge_occurrences": ingest.combined, "ndvi_resample": vegetation.resampled},
    {"project_points": points.projected, "route_corridors": routes.corridor_layer},
    {
        "points_with_ecoregion": ecoregions.tagged,
        "macro_grid_features": macro_grid.cell_features,
    },
    {"feature_matrix": features.matrix},
    {
        "train_continuous_models": continuous_ratings,
        "train_macro_grid_model": cell_rating,
    },
    {
        "suitability_rasters": suitability.suitability,
        "macro_grid_suitability": macro_grid.scored_cells,
    },
    {"habitat_impact_report": impacts.impact_report},
)

MAP_LAYERS = (
    layers.write_region,
    macro_grid.write_cell_map,
    macro_grid.write_suitability_map,
    routes.write_corridor_map,
)


def _count_stage_rows(study: Study, name: str, step: Stage) -> DataFrame:
    """Return a stage's row count; for a raster, each pixel in its extent counts as a row."""
    row_count = F.size(F.array_compact("pixels")) if step.grid else F.lit(1)
    return study.stored(step).select(
        F.lit(name).alias("stage"), F.zeroifnull(F.sum(row_count)).alias("row_count")
    )


def full_rebuild(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    feeds_dir: str | None = None,
) -> DataFrame:
    """Run every stage from the raw inputs to the impact report and return row counts per stage.

    Completed stages in ``work_dir`` are reused; incomplete, corrupt and stale ones are rebuilt.
    Saved models are reused until retrained. Scoring rejects stored layers with misaligned grids.
    If ``feeds_dir`` is set, the bird records are read from their publishers' text files.
    """
    study = Study(spark, data_dir, work_dir, feeds_dir)
    for phase in PHASES:
        study.prepare(*phase.values())
    study.prepare(*MAP_LAYERS)
    count_dfs = (
        _count_stage_rows(study, name, step)
        for phase in PHASES
        for name, step in phase.items()
    )
    return reduce(DataFrame.union, count_dfs)
