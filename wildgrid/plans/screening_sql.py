"""DuckDB SQL reference queries for the screening jobs."""

from wildgrid.plans.common_sql import (
    TARGET_SPECIES_SQL,
    TERRAIN_HEADER,
    TERRAIN_PIXELS,
    lies_in_pixel,
)
from wildgrid.plans.points_sql import PROJECT_POINTS

SPATIAL_BLOCKS = f"""
    WITH halves AS (
        SELECT scientific_name, median(x_meters) OVER () AS split_x,
               if(x_meters < split_x, 'west', 'east') AS half
        FROM ({PROJECT_POINTS}) WHERE x_meters IS NOT NULL),
    counts AS (
        SELECT scientific_name, block, split_x, count(*) FILTER (half = block) AS presences
        FROM (SELECT *, unnest(['west', 'east']) AS block FROM halves) GROUP BY ALL)
    SELECT scientific_name, block, split_x,
           CAST(sum(presences) OVER (PARTITION BY block) AS BIGINT) AS block_rows, presences,
           (block_rows - presences) / nullif(presences, 0) AS imbalance_ratio
    FROM counts QUALIFY scientific_name IS NOT NULL"""

_LABELLED_SCORES = f"""
    WITH points AS MATERIALIZED ({PROJECT_POINTS})
    SELECT scientific_name, predictor, score, if(recorded = scientific_name, 1, 0) AS present
    FROM (SELECT scientific_name AS recorded, unnest(['x_meters', 'y_meters']) AS predictor,
                 unnest([x_meters, y_meters]) AS score
          FROM points
          UNION ALL
          SELECT scientific_name, layer, v FROM points JOIN ({TERRAIN_HEADER}) h ON true
          JOIN ({TERRAIN_PIXELS}) t ON {lies_in_pixel("t", "h")}), ({TARGET_SPECIES_SQL})
    WHERE score IS NOT NULL"""

_RANKED_SCORES = f"""
    FROM (SELECT scientific_name,
                 unnest(['x_meters', 'y_meters', 'elevation', 'slope', 'aspect']) AS predictor
          FROM ({TARGET_SPECIES_SQL}))
    LEFT JOIN (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
               avg(present) OVER falling AS precision_here
        FROM ({_LABELLED_SCORES})
        WINDOW rising AS (PARTITION BY scientific_name, predictor ORDER BY score),
               falling AS (PARTITION BY scientific_name, predictor ORDER BY score DESC))
        USING (scientific_name, predictor)"""

PREDICTOR_ROC_AUC = f"""
    SELECT scientific_name, predictor, count(*) FILTER (present = 1) AS presences,
           count(*) FILTER (present = 0) AS absences,
           (sum(present * mid_rank) - presences * (presences + 1) / 2)
               / nullif(presences * absences, 0) AS roc_auc
    FROM ({_RANKED_SCORES}) GROUP BY 1, 2"""

PREDICTOR_AVERAGE_PRECISION = f"""
    SELECT scientific_name, predictor, avg(present) AS prevalence,
           avg(precision_here) FILTER (present = 1) AS average_precision
    FROM ({_RANKED_SCORES}) GROUP BY 1, 2"""

ENVELOPE_CLASSIFICATION_REPORT = f"""
    WITH heights AS MATERIALIZED (FROM ({_LABELLED_SCORES}) WHERE predictor = 'elevation'),
    envelopes AS (
        SELECT scientific_name, list(score ORDER BY score)[(count(*) + 19) // 20] AS low,
               list(score ORDER BY score)[(19 * count(*) + 19) // 20] AS high
        FROM heights WHERE present = 1 GROUP BY 1),
    verdicts AS (
        SELECT scientific_name, if(present = 1, 'present', 'absent') AS truth,
               if(score BETWEEN low AND high, 'present', 'absent') AS said
        FROM heights LEFT JOIN envelopes USING (scientific_name)),
    classes AS (
        SELECT scientific_name, label,
               coalesce(avg((truth = said)::INTEGER) FILTER (said = label), 0) AS precision_score,
               coalesce(avg((truth = said)::INTEGER) FILTER (truth = label), 0) AS recall_score,
               coalesce(2 * precision_score * recall_score
                        / nullif(precision_score + recall_score, 0), 0) AS f1_score,
               count(*) FILTER (truth = label) AS support,
               coalesce(avg((truth = said)::INTEGER), 0) AS accuracy
        FROM (SELECT scientific_name, unnest(['absent', 'present']) AS label FROM ({TARGET_SPECIES_SQL}))
        LEFT JOIN verdicts USING (scientific_name) GROUP BY 1, 2)
    FROM classes
    UNION ALL
    SELECT scientific_name, kind, sum(w * precision_score) / greatest(sum(w), 1),
           sum(w * recall_score) / greatest(sum(w), 1), sum(w * f1_score) / greatest(sum(w), 1),
           CAST(sum(support) AS BIGINT), max(accuracy)
    FROM (SELECT *, unnest(['macro avg', 'weighted avg']) AS kind, unnest([1, support]) AS w
          FROM classes)
    GROUP BY 1, 2"""
