"""Municipal boundary layers as tables.

A boundary table has ``CD_MUN, NM_MUN, ... , geometry`` with geometry as
``ARRAY<ARRAY<ARRAY<STRUCT<x, y>>>>`` (polygons, rings, vertices; x longitude, y latitude).
It is read from Parquet as is, or from a GeoJSON FeatureCollection whose features are
Polygons or MultiPolygons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COORDS = "array<array<array<array<double>>>>"


def _vertex(v):
    return F.struct(v[0].alias("x"), v[1].alias("y"))


_FEATURES = (
    "features array<struct<properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>>"
)


def read_geojson(spark: SparkSession, path: str, code: str = "CD_MUN", name: str = "NM_MUN") -> DataFrame:
    """Features of a GeoJSON FeatureCollection as boundary rows.

    Coordinates are taken as JSON text and parsed by geometry type, so Polygons and
    MultiPolygons can share a file: a Polygon becomes a one-part geometry. Properties are
    kept in ``properties`` (as text), with ``code`` and ``name`` as their own columns.
    """
    raw = spark.read.schema(_FEATURES).option("multiLine", True).json(path)
    features = raw.select(F.explode("features").alias("f"))
    geom_type = F.col("f.geometry.type")
    coords = F.col("f.geometry.coordinates")
    as_multi = F.when(
        geom_type == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>"))
    ).when(geom_type == "MultiPolygon", F.from_json(coords, _COORDS))
    geometry = F.transform(as_multi, lambda part: F.transform(part, lambda ring: F.transform(ring, _vertex)))
    return features.select(
        F.col("f.properties")[code].alias(code),
        F.col("f.properties")[name].alias(name),
        F.col("f.properties").alias("properties"),
        geometry.alias("geometry"),
    )


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Boundaries from a ``.geojson``/``.json`` file or a Parquet table."""
    if path.lower().endswith((".geojson", ".json")):
        return read_geojson(spark, path)
    return spark.read.parquet(path)
