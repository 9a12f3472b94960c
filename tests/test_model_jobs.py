"""Check the training, evaluation and impact jobs against each other and brute-force references."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.helpers import (
    assert_same_rows,
    average_precision,
    box,
    pairwise_auc,
    to_pandas,
)
from wildgrid.models.boosting import PresenceModel, fit_presence_model
from wildgrid.plans import (
    common_sql,
    ecoregions_sql,
    evaluation,
    features,
    features_sql,
    impacts,
    layers_sql,
    macro_grid,
    routes,
    routes_sql,
    sites,
    sites_sql,
    suitability,
    training,
)
from wildgrid.plans.layers import PREDICTORS
from wildgrid.plans.study import Study
from wildgrid.sources.tables import MissingDataError, read_folder, write_folder
from wildgrid.species import COMMON_NAMES, CUCKOO, HUMMINGBIRD, JAY, PIXEL_SPECIES


@pytest.fixture(scope="module")
def run(spark, data_dir, work_dir):
    """Return a function that runs a job on the completed study and caches the pandas result."""
    cache = {}

    def run_cached(job):
        if job not in cache:
            cache[job] = to_pandas(job(spark, data_dir, work_dir))
        return cache[job]

    return run_cached


@pytest.fixture(scope="module")
def usable(duck):
    return duck.sql(features_sql.CLEAN_TRAINING_ROWS).df()


@pytest.fixture
def study(spark, data_dir, work_dir):
    return Study(spark, data_dir, work_dir)


def predict_probabilities(model: PresenceModel, columns) -> np.ndarray:
    return 1 / (
        1 + np.exp(-model.leaf_table().log_odds([np.asarray(c) for c in columns]))
    )


def test_training_evaluates_on_stratified_20_percent_holdout(run, usable):
    report = run(training.train_continuous_models).set_index("scientific_name")
    predictions = run(training.holdout_predictions)
    assert (predictions.predicted == (predictions.probability > 0.5)).all()
    for species in PIXEL_SPECIES:
        metrics = report.loc[species]
        rows = predictions[predictions.target_name == species]
        class_counts = np.bincount(usable.scientific_name == species)
        test_counts = np.rint(class_counts / 5)
        scores = rows.probability.to_numpy()
        labels = rows.presence.to_numpy()
        assert list(np.bincount(labels)) == list(test_counts)
        assert (metrics.test_rows, metrics.test_presences) == (
            test_counts.sum(),
            test_counts[1],
        )
        assert metrics.train_rows == len(usable) - test_counts.sum()
        assert metrics.imbalance_ratio == pytest.approx(
            np.divide(*(class_counts - test_counts))
        )
        assert 0.65 < metrics.roc_auc == pytest.approx(pairwise_auc(scores, labels))
        assert metrics.pr_auc == pytest.approx(average_precision(scores, labels))


def test_training_from_source_tables_gives_the_same_metrics(spark, data_dir, run):
    metrics_df = training.train_continuous_models(spark, data_dir)
    assert_same_rows(metrics_df, run(training.train_continuous_models))


def test_saved_ecoregion_models_are_evaluated_without_refitting(run, monkeypatch):
    report = run(training.train_multispecies_models).set_index(
        ["label", "scientific_name"]
    )
    monkeypatch.delattr("wildgrid.plans.model_store.fit_presence_model")
    metrics = run(training.evaluate_saved_models)
    assert len(report) == 12 and (report.recall_score["macro avg"] > 0.7).all()
    assert (
        len(metrics) == 18 and (metrics.meets_target == (metrics.roc_auc > 0.8)).all()
    )
    for species, rows in metrics.groupby("scientific_name"):
        assert rows.importance.sum() == pytest.approx(1)
        assert set(rows.test_rows) == {report.support["macro avg", species]}
        assert set(rows.test_presences) == {report.support["present", species]}


def test_spatial_folds_split_at_the_median(spark, run, usable):
    folds = run(evaluation.spatial_cross_validation).set_index("fold")
    is_west = usable.x_meters < usable.x_meters.median()
    for fold, is_test in (("west_to_east", ~is_west), ("east_to_west", is_west)):
        sizes = folds.loc[fold, ["train_rows", "test_rows", "test_presences"]]
        assert list(sizes) == [
            (~is_test).sum(),
            is_test.sum(),
            usable.is_jay[is_test].sum(),
        ]
        assert folds.split_x[fold] == pytest.approx(usable.x_meters.median(), abs=1e-6)
        assert folds.imbalance_ratio[fold] == pytest.approx(
            1 / usable.is_jay[~is_test].mean() - 1
        )
        train_rows = usable[PREDICTORS].assign(presence=usable.is_jay, train_copies=1)[
            ~is_test
        ]
        model = fit_presence_model(
            spark.createDataFrame(pa.table(train_rows)), PREDICTORS
        )
        scores = predict_probabilities(model, usable[is_test][PREDICTORS].to_numpy().T)
        labels = usable.is_jay[is_test].to_numpy()
        assert folds.roc_auc[fold] == pytest.approx(pairwise_auc(scores, labels))


def test_spatial_folds_require_coordinates(spark, data_dir, study, tmp_path):
    write_folder(
        study.stored(features.matrix).drop("x_meters"),
        f"{tmp_path}/{features.matrix.folder}",
    )
    with pytest.raises(ValueError, match="lacks.*x_meters"):
        evaluation.spatial_cross_validation(spark, data_dir, str(tmp_path))


def test_baselines_use_the_same_holdout_set(run):
    baselines = run(evaluation.null_model_baselines).set_index("model")
    metrics = (
        run(training.train_continuous_models).set_index("scientific_name").loc[JAY]
    )
    assert set(baselines.index) == {"random", "coordinates_only", "environment"}
    assert set(baselines.test_rows) == {metrics.test_rows}
    assert baselines.roc_auc["environment"] == pytest.approx(metrics.roc_auc)
    assert 0 < abs(baselines.roc_auc["random"] - 0.5) < 2 / metrics.test_presences**0.5


def test_attributions_sum_to_log_odds_and_match_predictor_rankings(run, usable):
    attributions = run(evaluation.feature_attributions)
    contribs = attributions[evaluation.CONTRIBUTIONS]
    assert (len(attributions), attributions.presence.sum()) == (
        len(usable),
        usable.is_jay.sum(),
    )
    np.testing.assert_allclose(
        attributions.base_value + contribs.sum(axis=1), attributions.log_odds
    )
    rankings = run(evaluation.predictor_rankings).set_index(
        ["scientific_name", "predictor"]
    )
    jay_rankings = rankings.loc[JAY].loc[PREDICTORS]
    np.testing.assert_allclose(
        jay_rankings.mean_abs_contribution, contribs.abs().mean()
    )
    assert list(jay_rankings.sort_values("importance").importance_rank) == [
        5,
        4,
        3,
        2,
        1,
    ]
    assert len(rankings) == 15 and jay_rankings.contribution_rank["elevation_m"] == 1


def test_attributions_use_a_stratified_sample(study, usable, monkeypatch):
    monkeypatch.setattr(evaluation, "SAMPLE_SIZE", 2000)
    sample = to_pandas(evaluation.EXPLANATIONS[JAY].attributions(study))
    assert sample.copies.sum() == 2000 < len(usable)
    assert (sample.copies * sample.presence).sum() == int(
        2000 * usable.is_jay.mean() + 0.5
    )
    counts = sample.groupby(["presence", *PREDICTORS]).copies.sum()
    assert (
        counts <= usable.groupby(["is_jay", *PREDICTORS]).size()[counts.index]
    ).all()


def test_partial_dependence_spans_5th_to_95th_percentile(run, usable):
    curves = run(evaluation.partial_dependence)
    assert len(curves) == 150 and curves.mean_probability.between(0, 1).all()
    for predictor, values in curves.groupby("predictor").grid_value:
        assert [values.min(), values.max()] == pytest.approx(
            [*usable[predictor].quantile([0.05, 0.95])]
        )


def test_species_validation_suite(spark, run, usable, work_dir):
    report = run(evaluation.species_validation_suite)
    assert len(report) == 8 and set(report.train_rows + report.test_rows) == {
        len(usable)
    }
    assert (report.roc_auc[report.test_name == "environment"] > 0.65).all()
    for species in ("calypte_anna", "parabuteo_unicinctus"):
        folder = f"{work_dir}/explanations/{species}"
        assert read_folder(spark, f"{folder}/partial_dependence").count() == 150
        assert read_folder(spark, f"{folder}/attributions").count() == len(usable)


def test_macro_grid_model_training_and_validation(spark, run, work_dir):
    (metrics,) = run(macro_grid.train_macro_grid_model).itertuples()
    cells = run(macro_grid.macro_grid_suitability)
    report = run(evaluation.macro_grid_validation_suite).set_index("test_name")
    absence_mean, presence_mean = cells.groupby(
        "target_presence"
    ).hsi_probability.mean()
    assert 0 <= absence_mean < presence_mean <= 1
    assert metrics.test_presences == round(cells.target_presence.sum() / 5)
    assert len(report) == 4 and set(report.train_rows + report.test_rows) == {
        len(cells)
    }
    assert report.roc_auc["environment"] == pytest.approx(metrics.roc_auc)
    assert (
        report.train_rows["west_to_east"] == (cells.min_x < cells.min_x.median()).sum()
    )
    attributions_df = read_folder(
        spark, f"{work_dir}/explanations/coccyzus_americanus/attributions"
    )
    assert attributions_df.count() == len(cells) * 4 // 5


def test_suitability_matches_predicted_probability_for_valid_pixels(run, duck, study):
    stack = duck.sql(layers_sql.PREDICTOR_STACK).df()
    scored = run(suitability.suitability_rasters)
    assert len(scored) == 3 * len(stack)
    for species, model in training.CONTINUOUS_FAMILY.models(study).items():
        pixels = scored[scored.scientific_name == species].merge(
            stack, validate="one_to_one"
        )
        scores = predict_probabilities(model, pixels[PREDICTORS].to_numpy().T)
        assert len(pixels) == len(stack)
        np.testing.assert_allclose(
            pixels.hsi, np.where(pixels.is_valid, scores, -9999), rtol=1e-6
        )


def test_suitable_acres_by_ecoregion(run, duck):
    duck.register("scored", run(suitability.suitability_rasters))
    centres_sql = common_sql.with_pixel_centres(
        "FROM scored WHERE is_valid", common_sql.TERRAIN_HEADER
    )
    expected_sql = f"""
        SELECT scientific_name, ecoregion, count(*) AS scored_pixels,
               count(*) FILTER (hsi::DOUBLE > 0.70e0) AS high_pixels,
               high_pixels * 900 * 0.000247105e0 AS high_acres, avg(hsi) AS mean_hsi
        FROM ({centres_sql}) LEFT JOIN ({ecoregions_sql.ecoregion_names(centres_sql)}) USING (x, y)
        GROUP BY 1, 2"""
    assert_same_rows(
        run(suitability.suitable_acres_by_ecoregion), duck.sql(expected_sql)
    )


def test_impact_report_aggregates_habitat_by_corridor(spark, data_dir, run, duck):
    duck.register("scored", run(suitability.suitability_rasters))
    duck.register("scored_cells", run(macro_grid.macro_grid_suitability))
    duck.register(
        "cell_overlaps", to_pandas(routes.corridor_cell_overlay(spark, data_dir))
    )
    expected_sql = f"""
        WITH met AS (
            SELECT route_id, scientific_name, hsi::DOUBLE AS hsi, 900 AS area
            FROM ({routes_sql.CORRIDOR_PIXELS}) JOIN scored USING (pixel_col, pixel_row)
            WHERE is_valid
            UNION ALL
            SELECT route_id, '{CUCKOO}', hsi_probability, area_m2
            FROM cell_overlaps JOIN scored_cells USING (grid_id))
        SELECT route_id, common_name AS species, project_name, count(hsi) AS assessed_count,
               count(*) FILTER (hsi > 0.70e0) AS high_risk_count,
               round(sum(if(hsi > 0.70e0, area, 0)) * 0.000247105e0, 2) AS high_risk_acres
        FROM proposed_routes JOIN ({common_sql.TARGET_SPECIES_SQL}) ON len(vertices) > 0
        LEFT JOIN met USING (route_id, scientific_name) GROUP BY ALL"""
    report = run(impacts.habitat_impact_report)
    assert_same_rows(report, duck.sql(expected_sql))
    assert set(report.species[report.high_risk_acres > 0]) == set(COMMON_NAMES.values())


def test_assess_routes_requires_only_stored_maps(
    spark, data_dir, work_dir, run, tmp_path
):
    routes_path = f"{data_dir}/proposed_routes.parquet"
    output_dir = str(tmp_path / "report")
    report_df = impacts.assess_routes(spark, routes_path, work_dir, output_dir)
    assert_same_rows(report_df, run(impacts.habitat_impact_report))
    with pytest.raises(MissingDataError, match="run full_rebuild first"):
        impacts.assess_routes(spark, routes_path, str(tmp_path), output_dir)


def test_footprint_covering_study_area_includes_all_habitat(
    spark, work_dir, run, tmp_path
):
    def make_rect(west, east):
        return [[[west, 25], [east, 25], [east, 40], [west, 40], [west, 25]]]

    shapes = {
        1: {
            "type": "MultiPolygon",
            "coordinates": [make_rect(-120, -110), make_rect(-110, -100)],
        },
        3: {
            "type": "MultiPolygon",
            "coordinates": [make_rect(-120, -108), make_rect(-112, -100)],
        },
        2: {"type": "Polygon", "coordinates": make_rect(-90, -89.9)},
    }
    footprints = (
        {"properties": {"footprint_id": key}, "geometry": shapes[key]} for key in shapes
    )
    (tmp_path / "in").write_text("\n".join(map(json.dumps, footprints)))
    report_df = impacts.assess_footprints(
        spark, f"{tmp_path}/in", work_dir, f"{tmp_path}/out"
    )
    pixels = run(suitability.suitability_rasters)
    cells = run(macro_grid.macro_grid_suitability)
    areas = (pixels.hsi > 0.7).groupby(pixels.scientific_name).sum() * 900
    areas[CUCKOO] = (cells.hsi_probability > 0.7).sum() * 5000**2
    expected = {
        (1, COMMON_NAMES[name]): area * 0.000247105 for name, area in areas.items()
    }
    expected |= {(3, name): acres for (_, name), acres in expected.items()}
    expected |= {(2, name): 0 for name in COMMON_NAMES.values()}
    actual = {
        (row.footprint_id, row.species): row.high_risk_acres
        for row in report_df.collect()
    }
    assert actual == pytest.approx(expected, abs=0.0051)


def test_ecoregion_footprints_match_ecoregion_totals(run, duck):
    report = run(impacts.footprint_impact_report)
    [(ecoregion_count,)] = duck.sql(
        "SELECT count(DISTINCT us_l3name) FROM ecoregions"
    ).fetchall()
    assert len(report) == 4 * ecoregion_count
    totals = run(suitability.suitable_acres_by_ecoregion).dropna(subset="ecoregion")
    expected = {
        "footprint_name": totals.ecoregion,
        "species": totals.scientific_name.map(COMMON_NAMES),
        "assessed_count": totals.scored_pixels,
        "high_risk_count": totals.high_pixels,
        "assessed_acres": totals.scored_pixels * 900 * 0.000247105,
        "high_risk_acres": totals.high_acres.round(2),
    }
    pixel_report = report[
        (report.species != COMMON_NAMES[CUCKOO]) & (report.assessed_count > 0)
    ]
    assert_same_rows(pixel_report, pd.DataFrame(expected))


def test_overlapping_polygon_area_is_counted_once(spark, work_dir, run, tmp_path):
    cells = run(macro_grid.macro_grid_suitability)
    cell = cells.loc[cells.hsi_probability.idxmax()]

    def make_square(dx):
        return [
            box(cell.min_x + dx, cell.min_y, cell.min_x + dx + 1000, cell.min_y + 1000)
        ]

    offsets = [
        ("once", 0),
        ("twice", 0),
        ("twice", 0),
        ("half", 0),
        ("half", 500),
        (None, 0),
    ]
    layer = pa.Table.from_pylist(
        [{"site": name, "rings": make_square(dx)} for name, dx in offsets]
    )
    spark.createDataFrame(layer).write.parquet(f"{tmp_path}/layer")
    folders = work_dir, f"{tmp_path}/out"
    report = to_pandas(
        impacts.assess_polygon_layer(spark, f"{tmp_path}/layer", "site", *folders)
    )
    cuckoo_report = report[report.species == COMMON_NAMES[CUCKOO]].set_index(
        "footprint_name"
    )
    expected = {"once": 247.105, "twice": 247.105, "half": 370.6575}
    assert cuckoo_report.assessed_acres.to_dict() == pytest.approx(expected)
    assert cuckoo_report.high_risk_acres.to_dict() == pytest.approx(
        expected, abs=0.0051
    )
    assert (
        set(cuckoo_report.assessed_count) == set(cuckoo_report.high_risk_count) == {1}
    )


def test_model_size_comparison_uses_only_training_rows(spark, data_dir, work_dir, run):
    comparison_df = training.compare_model_sizes(
        spark, data_dir, work_dir, JAY, "1,3", "1,2"
    )
    metrics = (
        run(training.train_continuous_models).set_index("scientific_name").loc[JAY]
    )
    results = to_pandas(comparison_df).set_index(["trees", "depth"])
    assert set(results.train_rows + results.validation_rows) == {metrics.train_rows}
    assert (results.validation_rows - metrics.train_rows / 5).abs().max() <= 1
    assert len(results) == 4 and results.roc_auc[3, 2] > results.roc_auc[1, 1]


def test_alternatives_are_ranked_by_acres_then_id(run):
    report = run(impacts.habitat_impact_report).dropna(subset="project_name")
    totals = report.groupby(["route_id", "project_name"]).high_risk_acres.sum().round(2)
    by_project = totals.groupby("project_name")
    expected = pd.DataFrame(
        {
            "alternative_count": by_project.transform("size"),
            "total_high_risk_acres": totals,
            "impact_rank": by_project.rank(method="first").astype(int),
        }
    ).reset_index()
    assert_same_rows(run(impacts.route_alternative_ranking)[expected.columns], expected)


def test_site_risk_map_and_acreage_match_terrain_model_predictions(run, duck, study):
    report = run(training.train_terrain_model).set_index("label")
    assert report.recall_score["macro avg"] > 0.65
    model = training.TERRAIN_FAMILY.models(study)[HUMMINGBIRD]
    grid = duck.sql(sites_sql.SITE_TERRAIN_GRID).df()
    ecoregion_codes = np.full(
        len(grid), model.categories.index(sites.SITE_ECOREGION) + 1
    )
    scores = predict_probabilities(
        model, [grid.elevation_m, grid.slope_deg, grid.aspect_deg, ecoregion_codes]
    )
    grid["probability"] = np.where(grid.in_radius, scores, np.nan)
    risk_map = run(sites.site_risk_map)
    assert_same_rows(risk_map, grid[risk_map.columns])

    duck.register("site_pixels", grid)
    lower_left = "SELECT request_id, min(x_meters) AS x, min(y_meters) - 30 AS y FROM site_pixels"
    upper_right = "SELECT request_id, max(x_meters) + 30 AS x, max(y_meters) AS y FROM site_pixels"
    expected_sql = f"""
        SELECT request_id, round(count(*) * 0.222394)::BIGINT AS total_acres,
               round(count_if(p >= 0.7) * 0.222394)::BIGINT AS high_acres,
               round(count_if(p >= 0.3 AND p < 0.7) * 0.222394)::BIGINT AS moderate_acres,
               round(count_if(p < 0.3) * 0.222394)::BIGINT AS low_acres,
               a.longitude AS lon_min, a.latitude AS lat_min,
               b.longitude AS lon_max, b.latitude AS lat_max
        FROM (SELECT request_id, probability AS p FROM site_pixels WHERE in_radius)
        JOIN ({common_sql.with_lon_lat(f"{lower_left} GROUP BY 1")}) a USING (request_id)
        JOIN ({common_sql.with_lon_lat(f"{upper_right} GROUP BY 1")}) b USING (request_id)
        GROUP BY ALL"""
    assert_same_rows(run(sites.site_risk_acreage), duck.sql(expected_sql))


def test_assess_sites_matches_rasters_and_acreage_of_equivalent_requests(
    spark, data_dir, work_dir, run, duck, tmp_path, monkeypatch
):
    risk_map = run(sites.site_risk_map)
    acreage = run(sites.site_risk_acreage)
    monkeypatch.delattr("wildgrid.plans.model_store.fit_presence_model")
    requests = duck.sql("SELECT request_id AS site_id, * FROM site_requests")
    requests.write_parquet(f"{tmp_path}/sites")
    batch_df = sites.assess_sites(
        spark, f"{tmp_path}/sites", data_dir, work_dir, f"{tmp_path}/out"
    )
    assert_same_rows(
        batch_df, acreage.rename(columns={"request_id": "site_id"})[batch_df.columns]
    )

    all_blocks = to_pandas(read_folder(spark, f"{tmp_path}/out/blocks"))
    corners = duck.sql(
        f"FROM ({sites_sql.SITE_TERRAIN_GRID}) WHERE pixel_col + pixel_row = 0"
    ).df()
    for corner in corners.itertuples():
        blocks = all_blocks[all_blocks.site_id == corner.request_id].sort_values(
            ["block_row", "block_col"]
        )
        pixels = risk_map[risk_map.request_id == corner.request_id]
        width = pixels.pixel_col.max() + 1
        blocks_per_side = pixels.pixel_col.max() // 16 + 1
        image = np.full((16 * blocks_per_side, 16 * blocks_per_side), np.nan)
        image[pixels.pixel_row, pixels.pixel_col] = pixels.probability
        tiles = (
            image.reshape(blocks_per_side, 16, blocks_per_side, 16)
            .swapaxes(1, 2)
            .reshape(-1, 256)
        )
        np.testing.assert_array_equal(np.stack(blocks.pixels), tiles)
        counts = np.sum([tiles >= 0, tiles >= 0.7, tiles < 0.3], axis=2).T
        np.testing.assert_array_equal(
            blocks[["inside_count", "high_count", "low_count"]], counts
        )
        origins = blocks[["x0", "y0", "side_pixels"]].drop_duplicates()
        np.testing.assert_allclose(
            origins, [[corner.x_meters, corner.y_meters, width]], rtol=1e-12
        )

    site = requests.filter(f"site_id = {corner.request_id}").select(
        "latitude, longitude, radius_km"
    )
    folders = data_dir, work_dir, f"{tmp_path}/one"
    single_result = sites.assess_site(spark, *site.fetchall()[0], *folders).first()
    assert (
        single_result[1:]
        == batch_df.where(f"site_id = {corner.request_id}").first()[1:]
    )
    with pytest.raises(ValueError, match="radius from 1 to 10"):
        sites.assess_site(spark, 32.0, -111.0, 50.0, *folders)
