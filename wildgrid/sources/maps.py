"""Read and write GIS map layers as newline-delimited GeoJSON in longitude and latitude."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wildgrid.functions.projection import project_vertices, unproject_vertices


def write_map_layer(
    features_df: DataFrame, polygons_expr: str, properties: Sequence[str], path: str
) -> None:
    """Overwrite a map layer with one MultiPolygon feature per row.

    ``polygons_expr`` is a SQL expression for an array of polygons, each an array of closed rings
    in metres.
    """
    ring_expr = unproject_vertices("ring")
    coordinates = F.expr(
        f"transform({polygons_expr}, polygon -> transform(polygon, ring -> {ring_expr}))"
    )
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"), coordinates.alias("coordinates")
    )
    features_df.select(
        F.lit("Feature").alias("type"),
        F.struct(*properties).alias("properties"),
        geometry.alias("geometry"),
    ).write.json(path, mode="overwrite", ignoreNullFields=False)


def read_map_layer(spark: SparkSession, path: str, properties_schema: str) -> DataFrame:
    """Read a map layer as one row per polygon: the declared properties and ``rings`` in metres."""
    schema = f"properties struct<{properties_schema}>, geometry struct<type string, coordinates string>"
    rings_type = "array<array<array<double>>>"
    polygons_expr = f"""CASE geometry.type
        WHEN 'Polygon' THEN array(from_json(geometry.coordinates, '{rings_type}'))
        WHEN 'MultiPolygon' THEN from_json(geometry.coordinates, 'array<{rings_type}>')
        ELSE raise_error('A map layer may hold only polygons.')
    END"""
    ring_expr = project_vertices(
        "transform(ring, pair -> struct(pair[0] AS lon, pair[1] AS lat))"
    )
    return (
        spark.read.json(path, schema, mode="FAILFAST")
        .selectExpr("properties", f"explode({polygons_expr}) AS polygon")
        .selectExpr("properties.*", f"transform(polygon, ring -> {ring_expr}) AS rings")
    )
