"""Risk maps and acreage for circular project sites, batched in a single job."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.pixels import (
    NODATA_BLOCK,
    BLOCK_KEY,
    BLOCK_PIXELS,
    NODATA,
    is_valid,
    or_nodata,
    nodata_to_null,
)
from wildgrid.functions.sql import assign, double
from wildgrid.models.boosting import PresenceModel
from wildgrid.operators import rasters, sites
from wildgrid.operators.balance import adaptive_skew_join
from wildgrid.operators.rasters import PIXEL_KEY
from wildgrid.operators.sites import ACRE_BANDS, CIRCLE_KEY
from wildgrid.operators.terrain import FLAT_ASPECT
from wildgrid.plans.layers import raw_terrain
from wildgrid.plans.region import TERRAIN, terrain_frame
from wildgrid.plans.study import Stage, Study, stage
from wildgrid.plans.training import TERRAIN_FAMILY
from wildgrid.plans.vegetation import mosaic
from wildgrid.sources.sheets import Area
from wildgrid.sources.tables import create_small_table, write_folder
from wildgrid.species import HUMMINGBIRD

__all__ = [
    "assess_site",
    "assess_sites",
    "site_band_acres",
    "site_risk_acreage",
    "site_risk_map",
    "site_terrain_grid",
]

# Site maps use this fixed ecoregion when scoring every pixel.
SITE_ECOREGION = "Sonoran Basin and Range"
TERRAIN_FILL_VALUES = {
    "elevation_m": NODATA,
    "slope_deg": NODATA,
    "aspect_deg": FLAT_ASPECT,
}
SITES_SCHEMA = "site_id bigint, latitude double, longitude double, radius_km double"


class Assessment(NamedTuple):
    """The stored risk rasters and acreage by risk band for a set of sites."""

    blocks: DataFrame
    acreage: DataFrame


def _load_valid_requests(study: Study) -> DataFrame:
    return sites.filter_valid_requests(study.table("site_requests"))


def site_model(study: Study) -> PresenceModel:
    """Return the saved hummingbird terrain model."""
    return TERRAIN_FAMILY.models(study)[HUMMINGBIRD]


def _compute_per_distinct_circle(
    requests: DataFrame, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute results once per distinct circle and join them back to the requests."""
    results = compute(requests.select(*CIRCLE_KEY).distinct())
    return adaptive_skew_join(requests, results, CIRCLE_KEY).drop(*CIRCLE_KEY)


def _load_covered_blocks(study: Study, raster: Stage, circles: DataFrame) -> DataFrame:
    positions = sites.covered_block_positions(circles, study.frame(raster))
    return rasters.select_blocks_at(
        study.rows(raster, Area.around(positions)), positions
    )


def _load_covered_terrain(study: Study, circles: DataFrame) -> DataFrame:
    return rasters.stack(_load_covered_blocks(study, raw_terrain, circles), TERRAIN)


def _risk_pixels(study: Study, circles: DataFrame) -> DataFrame:
    """Return each circle's map pixels with a ``risk`` column.

    Risk depends only on the terrain pixel, so the terrain is scored once and then sampled,
    regardless of how many maps overlap it.
    """
    model = study.once(site_model)
    ecoregion = model.category_code(SITE_ECOREGION)

    def fill_missing(layer: str, fill: Callable[[str], str]) -> str:
        return f"transform(coalesce({layer}, {NODATA_BLOCK}), value -> {fill('value')})"

    scored = assign(
        _load_covered_terrain(study, circles),
        elevation_m=fill_missing("elevation_m", or_nodata),
        slope_deg=fill_missing("slope_deg", or_nodata),
        aspect_deg=fill_missing("aspect_deg", sites.flat_if_unknown),
        ecoregion=f"array_repeat({double(ecoregion)}, {BLOCK_PIXELS})",
    ).select(*BLOCK_KEY, model.block_probabilities(score_gaps=True).alias("risk"))
    default_risk = model.probability_of({**TERRAIN_FILL_VALUES, "ecoregion": ecoregion})
    pixels = sites.sample_maps(circles, scored, terrain_frame(study))
    return assign(pixels, risk=f"if({is_valid('risk')}, risk, {double(default_risk)})")


def risk_acreage(study: Study, requests: DataFrame) -> DataFrame:
    """Compute acreage by risk band and map corners for valid requests."""

    def compute_acreage(circles: DataFrame) -> DataFrame:
        bands = sites.band_acreage(_risk_pixels(study, circles), F.col("risk"))
        return sites.with_map_corners(
            bands.select(*CIRCLE_KEY, *(f"{b}_acres" for b in ACRE_BANDS))
        )

    return _compute_per_distinct_circle(requests, compute_acreage)


@stage("site_maps/headers")
def map_headers(study: Study) -> DataFrame:
    """Return the origin, size and nodata value of each request's map."""
    return sites.map_headers(_load_valid_requests(study))


def _risk_blocks(study: Study, requests: DataFrame) -> DataFrame:
    """Build each request's map blocks, with NaN outside the radius and null beyond the map edge."""

    def build_blocks(circles: DataFrame) -> DataFrame:
        pixels = assign(
            _risk_pixels(study, circles), pixels="if(in_radius, risk, double('NaN'))"
        )
        return rasters.pack(pixels, ["pixels"], CIRCLE_KEY)

    return _compute_per_distinct_circle(requests, build_blocks)


@stage("site_maps/blocks")
def map_blocks(study: Study) -> DataFrame:
    """Build the raster blocks of each request's map."""
    return _risk_blocks(study, _load_valid_requests(study))


def site_terrain_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the raw terrain on a 30 m grid around each requested site."""
    study = Study(spark, data_dir)
    requests = _load_valid_requests(study)
    pixels = sites.sample_maps(
        requests, _load_covered_terrain(study, requests), terrain_frame(study)
    )
    return assign(pixels, aspect_deg=sites.flat_if_unknown("aspect_deg")).drop(
        *CIRCLE_KEY
    )


def site_band_acres(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report the acres of dense, moderate and sparse vegetation around each requested site."""
    study = Study(spark, data_dir, work_dir)

    def compute_acreage(circles: DataFrame) -> DataFrame:
        blocks = _load_covered_blocks(study, mosaic, circles)
        pixels = sites.sample_maps(circles, blocks, study.frame(mosaic))
        return sites.band_acreage(pixels, F.expr(nodata_to_null("pixels")))

    return _compute_per_distinct_circle(_load_valid_requests(study), compute_acreage)


def site_risk_map(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Write a hummingbird risk raster for each requested site, with NaN outside its radius.

    Each request has its own header and blocks, written to two shared tables rather than one file
    per request. ``requests_path`` overrides the study's requests with another Parquet table.
    """
    study = Study(spark, data_dir, work_dir, site_requests=requests_path)
    study.replace(map_headers)
    pixels = rasters.pixel_rows(
        study.replace(map_blocks), "probability", ["request_id"]
    )
    in_radius = (~F.isnan("probability")).alias("in_radius")
    return pixels.select("request_id", *PIXEL_KEY, in_radius, "probability")


def site_risk_acreage(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    requests_path: str | None = None,
) -> DataFrame:
    """Report the high, moderate and low risk acres around each requested site.

    ``requests_path`` overrides the study's requests with another Parquet table.
    """
    study = Study(spark, data_dir, work_dir, site_requests=requests_path)
    return risk_acreage(study, _load_valid_requests(study))


def assess(study: Study, new_sites: DataFrame, output_dir: str) -> Assessment:
    """Write the ``headers``, ``blocks`` and ``acreage`` tables for new sites.

    Each site has a ``site_id``, ``latitude``, ``longitude`` and ``radius_km``. Sites with invalid
    coordinates or a radius outside 1 to 10 km are dropped.
    """

    def write_output(df: DataFrame, name: str) -> DataFrame:
        return write_folder(
            df.withColumnRenamed("request_id", "site_id"), f"{output_dir}/{name}"
        )

    study.prepare(site_model, raw_terrain)
    requests = sites.filter_valid_requests(
        new_sites.withColumn("request_id", F.col("site_id"))
    )
    headers = sites.map_headers(requests)
    write_output(headers, "headers")
    blocks_with_headers = _risk_blocks(study, requests).join(headers, "request_id")
    blocks_with_counts = sites.with_band_counts(blocks_with_headers).selectExpr(
        "request_id",
        *BLOCK_KEY,
        "x0",
        "y0",
        "width AS side_pixels",
        "inside_count",
        "high_count",
        "low_count",
        "transform(pixels, p -> coalesce(p, double('NaN'))) AS pixels",
    )
    blocks = write_output(blocks_with_counts, "blocks")
    return Assessment(
        blocks, write_output(sites.block_acreage(blocks, "site_id"), "acreage")
    )


def assess_sites(
    spark: SparkSession, sites_path: str, data_dir: str, work_dir: str, output_dir: str
) -> DataFrame:
    """Write a risk raster for each site in a Parquet table and report acreage by risk band.

    Reuses the study's saved model and stored terrain, building them first only if needed.
    """
    new_sites = spark.read.schema(SITES_SCHEMA).parquet(sites_path)
    return assess(Study(spark, data_dir, work_dir), new_sites, output_dir).acreage


def assess_site(
    spark: SparkSession,
    latitude: float,
    longitude: float,
    radius_km: float,
    data_dir: str,
    work_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write the risk raster for a single site and report acreage by risk band."""
    site = create_small_table(
        spark, [(0, latitude, longitude, radius_km)], SITES_SCHEMA
    )
    if sites.filter_valid_requests(
        site.withColumnRenamed("site_id", "request_id")
    ).isEmpty():
        raise ValueError(
            "A site needs a centre on the globe and a radius from 1 to 10 km."
        )
    return assess(Study(spark, data_dir, work_dir), site, output_dir).acreage
