"""Reports never use missing, corrupt or stale stages, and models keep their train/test split."""

import shutil

import pytest

from tests.helpers import assert_same_rows, to_pandas, write_tables
from wildgrid.plans import evaluation, impacts, ingest, points, suitability, training
from wildgrid.plans.rebuild import full_rebuild
from wildgrid.plans.study import Study
from wildgrid.sources.tables import CorruptDataError, MissingDataError, write_folder
from wildgrid.species import JAY


@pytest.fixture
def own_study(work_dir, tmp_path):
    return shutil.copytree(work_dir, tmp_path / "study")


def test_rebuild_fails_without_vegetation_tiles(spark, tiny_dir, tmp_path):
    data_dir = write_tables(tmp_path / "tables", tiny_dir, ndvi_blocks=[])
    with pytest.raises(MissingDataError, match="no tiles"):
        full_rebuild(spark, data_dir, str(tmp_path / "study"))
    assert not (tmp_path / "study" / impacts.impact_report.folder).exists()


def test_rejects_stage_with_missing_part_file(spark, data_dir, own_study):
    # Simulate corruption by deleting a part file.
    next((own_study / ingest.combined.folder).glob("part-*")).unlink()
    with pytest.raises(CorruptDataError, match="lost or gained files"):
        ingest.validate_merged_occurrences(spark, data_dir, str(own_study))


def test_overwriting_stage_invalidates_only_downstream_stages(
    spark, data_dir, own_study
):
    reports = Study(spark, data_dir).rows(ingest.cleaned_reports).limit(5)
    write_folder(reports, str(own_study / ingest.cleaned_reports.folder))
    study = Study(spark, data_dir, str(own_study))
    assert study.has(ingest.cleaned_reports) and study.has(ingest.zero_filled)
    assert not study.has(ingest.combined) and not study.has(points.projected)
    assert study.stored(points.projected).where("source = 'inaturalist'").count() == 5


def test_retraining_refreshes_reports_and_baselines(
    spark, data_dir, own_study, tmp_path
):
    dirs = data_dir, str(own_study)
    before = to_pandas(Study(spark, *dirs).stored(impacts.impact_report))
    metrics = to_pandas(
        training.train_continuous_models(spark, *dirs, trees=1, depth=1)
    )
    assert not Study(spark, *dirs).has(suitability.suitability)
    with pytest.raises(MissingDataError, match="out of date"):
        routes_path = f"{data_dir}/proposed_routes.parquet"
        impacts.assess_routes(
            spark, routes_path, str(own_study), str(tmp_path / "report")
        )
    after = to_pandas(impacts.habitat_impact_report(spark, *dirs))
    assert after.high_risk_acres.sum() != pytest.approx(before.high_risk_acres.sum())
    assert Study(spark, *dirs).has(suitability.suitability)

    baselines = to_pandas(evaluation.null_model_baselines(spark, *dirs)).set_index(
        "model"
    )
    expected = metrics.set_index("scientific_name").roc_auc[JAY]
    assert baselines.roc_auc["environment"] == pytest.approx(expected)


def test_model_family_keeps_its_split_when_another_is_retrained(
    spark, data_dir, duck, own_study, tmp_path
):
    work_dir = str(own_study)
    params = {"trees": 1, "depth": 2}
    training.train_multispecies_models(spark, data_dir, work_dir, **params)
    before = to_pandas(training.evaluate_saved_models(spark, data_dir, work_dir))
    subset = (
        duck.sql("FROM sightings WHERE observation_id % 2 = 0")
        .to_arrow_table()
        .to_pylist()
    )
    subset_dir = write_tables(tmp_path / "tables", data_dir, sightings=subset)
    retrained = to_pandas(
        training.train_continuous_models(spark, subset_dir, work_dir, **params)
    )
    assert retrained.test_rows.max() < 0.7 * before.test_rows.min()
    assert_same_rows(
        training.evaluate_saved_models(spark, subset_dir, work_dir), before
    )

    # Simulate corruption by deleting a part file.
    next((own_study / training.ECOREGION_FAMILY.split.folder).glob("part-*")).unlink()
    with pytest.raises(CorruptDataError, match="lost their split"):
        training.evaluate_saved_models(spark, subset_dir, work_dir)
