"""DuckDB SQL reference queries for the feature matrix jobs."""

from wildgrid.plans.common_sql import TERRAIN_HEADER, VEGETATION_HEADER, lies_in_pixel
from wildgrid.plans.ecoregions_sql import POINTS_WITH_ECOREGION
from wildgrid.plans.layers_sql import CLIPPED_LAYERS
from wildgrid.plans.vegetation_sql import NDVI_MOSAIC

_PREDICTORS = "elevation_m, slope_deg, aspect_deg, ndvi, distance_to_water_m"

FEATURE_MATRIX = f"""
    SELECT p.*, coalesce(elevation, -9999) AS elevation_m, coalesce(slope, -9999) AS slope_deg,
           coalesce(aspect, -9999) AS aspect_deg, coalesce(m.ndvi, -9999) AS ndvi,
           coalesce(water, -9999) AS distance_to_water_m
    FROM ({POINTS_WITH_ECOREGION}) p
    JOIN ({TERRAIN_HEADER}) terrain ON true JOIN ({VEGETATION_HEADER}) vegetation ON true
    LEFT JOIN ({CLIPPED_LAYERS}) c ON {lies_in_pixel("c", "terrain")}
    LEFT JOIN ({NDVI_MOSAIC}) m ON {lies_in_pixel("m", "vegetation")}"""

VERIFY_FEATURE_MATRIX = f"""
    WITH features AS MATERIALIZED ({FEATURE_MATRIX})
    SELECT 'size' AS section, 'rows' AS item, count(*) AS row_count FROM features
    UNION ALL
    SELECT 'missing', * FROM (
        UNPIVOT (SELECT count(*) - count(nullif(COLUMNS(*), -9999))
                 FROM (SELECT {_PREDICTORS} FROM features)) ON COLUMNS(*))
    UNION ALL
    SELECT 'species', species, count(scientific_name)
    FROM (SELECT unnest(['Calypte anna', 'Parabuteo unicinctus', 'Aphelocoma wollweberi'])
              AS species)
    LEFT JOIN features ON scientific_name = species GROUP BY ALL"""

CLEAN_TRAINING_ROWS = f"""
    SELECT *, if(scientific_name = 'Calypte anna', 1, 0) AS is_hummingbird,
           if(scientific_name = 'Parabuteo unicinctus', 1, 0) AS is_hawk,
           if(scientific_name = 'Aphelocoma wollweberi', 1, 0) AS is_jay
    FROM ({FEATURE_MATRIX}) WHERE -9999 NOT IN ({_PREDICTORS})"""

CLASS_BALANCE = f"""
    SELECT *, absences / presences AS imbalance_ratio
    FROM (SELECT scientific_name, count(*) AS presences,
                 CAST(sum(count(*)) OVER () - count(*) AS BIGINT) AS absences
          FROM ({CLEAN_TRAINING_ROWS}) GROUP BY 1)
    WHERE scientific_name IS NOT NULL"""

SPECIES_HABITAT_PROFILE = f"""
    SELECT scientific_name, predictor, count(*) AS record_count, avg(v) AS mean_value,
           min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max_value
    FROM (UNPIVOT ({CLEAN_TRAINING_ROWS}) ON {_PREDICTORS} INTO NAME predictor VALUE v)
    WHERE scientific_name IS NOT NULL GROUP BY 1, 2"""
