"""Municipal boundaries: outlines, reprojection and point-in-polygon tests.

Boundaries are rows with ``geometry ARRAY<ARRAY<ARRAY<STRUCT<x, y>>>>``: polygons
(parts), rings (the first a shell, the rest holes) and closed vertex lists in degrees.

Point-in-polygon uses a grid of map cells. A cell that no boundary touches lies wholly inside or
outside each municipality, so its points need one lookup. Only points in cells that a boundary
touches are tested by the even-odd rule, against the edges of their own latitude band. Both
indexes are written tables that grow with the map, not with the points, and Spark broadcasts
them while they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetlake.functions.geo import has_finite_point, mercator_x, mercator_y
from fleetlake.session import materialize, spread

# Height of a latitude band in degrees: about 1.1 km, a few edges per ring per band.
BAND_DEG = 0.01
# Side of a map cell in degrees: about 2.2 km.
CELL_DEG = 0.02


def boundary_outline(boundaries: DataFrame) -> DataFrame:
    """One row per vertex of every ring of every part, closing vertex included."""
    parts = boundaries.select("CD_MUN", "NM_MUN", F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select("CD_MUN", "NM_MUN", "part", F.posexplode("rings").alias("ring", "vertices"))
    verts = rings.select("CD_MUN", "NM_MUN", "part", "ring", F.posexplode("vertices").alias("seq", "v"))
    return verts.select(
        "CD_MUN",
        "NM_MUN",
        F.col("part").cast("int"),
        F.col("ring").cast("int"),
        F.col("seq").cast("int"),
        F.col("v.x").alias("x"),
        F.col("v.y").alias("y"),
    )


def select_boundary(boundaries: DataFrame, name: str) -> DataFrame:
    """Polygons of the municipality named exactly ``name``, every vertex in Web Mercator."""

    def project(v: Column) -> Column:
        return F.struct(mercator_x(v["x"], v["y"]).alias("x"), mercator_y(v["x"], v["y"]).alias("y"))

    geometry = F.transform(
        "geometry", lambda part: F.transform(part, lambda ring: F.transform(ring, project))
    )
    return boundaries.filter(F.col("NM_MUN") == F.lit(name)).select(
        "CD_MUN", "NM_MUN", geometry.alias("geometry")
    )


def boundary_edges(boundaries: DataFrame) -> DataFrame:
    """Ring edges ``(key, x1, y1, x2, y2)``; ``key`` is {CD_MUN, part}."""
    outline = boundary_outline(boundaries)
    rings = outline.groupBy("CD_MUN", "part", "ring").agg(F.sort_array(F.collect_list(F.struct("seq", "x", "y"))).alias("v"))
    n = F.size("v")
    pairs = F.arrays_zip(F.slice("v", 1, n - 1).alias("a"), F.slice("v", 2, n - 1).alias("b"))
    edges = rings.filter(n >= 2).select(F.struct("CD_MUN", "part").alias("key"), F.explode(pairs).alias("e"))
    return edges.select(
        "key",
        F.col("e.a.x").alias("x1"),
        F.col("e.a.y").alias("y1"),
        F.col("e.b.x").alias("x2"),
        F.col("e.b.y").alias("y2"),
    )


def band_of(lat: Column, band: float = BAND_DEG) -> Column:
    return F.floor(lat / F.lit(band)).cast("bigint")


def band_index(boundaries: DataFrame, band: float = BAND_DEG) -> DataFrame:
    """``(band, edges)``: for every latitude band, the edges whose latitude span meets it."""
    edges = boundary_edges(boundaries).filter(F.col("y1") != F.col("y2"))  # no ray crosses a level edge
    lo = band_of(F.least("y1", "y2"), band)
    hi = band_of(F.greatest("y1", "y2"), band)
    exploded = edges.select("*", F.explode(F.sequence(lo, hi)).alias("band"))
    return exploded.groupBy("band").agg(F.collect_list(F.struct("key", "x1", "y1", "x2", "y2")).alias("edges"))


def inside_by_edges(points: DataFrame, bands: DataFrame, px: Column, py: Column) -> DataFrame:
    """Add ``inside`` by the even-odd rule over the edges of each point's ``band`` (null: none)."""
    key = bands.schema["edges"].dataType.elementType["key"].dataType

    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (px < x_at)

    def toggle(odd: Column, e: Column) -> Column:
        k = e["key"]
        return F.when(F.array_contains(odd, k), F.array_remove(odd, k)).otherwise(F.array_append(odd, k))

    # A part contains the point when the ray to the right crosses its rings an odd number of
    # times (a hole's crossings cancel its shell's).
    crossed = F.filter(F.coalesce("edges", F.array()), crosses)
    codes = F.aggregate(crossed, F.array().cast(ArrayType(key)), toggle, lambda odd: F.array_distinct(F.transform(odd, lambda k: k["CD_MUN"])))
    return points.join(bands, "band", "left").withColumn("inside", codes).drop("band", "edges")


def cell_index(boundaries: DataFrame, bands: DataFrame, cell: float = CELL_DEG, band: float = BAND_DEG) -> DataFrame:
    """``(cell_x, cell_y, border, codes)``: the map cells that a boundary may touch (``border``),
    and the others that lie inside municipalities, with their codes."""
    edges = boundary_edges(boundaries)

    def cells(boxes: DataFrame) -> DataFrame:
        span = lambda a, b: F.explode(F.sequence(band_of(F.least(a, b), cell), band_of(F.greatest(a, b), cell)))
        return boxes.select(span("x1", "x2").alias("cell_x"), "y1", "y2").select("cell_x", span("y1", "y2").alias("cell_y")).distinct()

    low, high = (lambda a, b: F.min(F.least(a, b))), (lambda a, b: F.max(F.greatest(a, b)))
    parts = edges.groupBy("key").agg(low("x1", "x2").alias("x1"), high("x1", "x2").alias("x2"), low("y1", "y2").alias("y1"), high("y1", "y2").alias("y2"))
    border = cells(edges)
    px, py = ((F.col(c) + 0.5) * cell for c in ("cell_x", "cell_y"))
    within = inside_by_edges(cells(parts).join(border, ["cell_x", "cell_y"], "left_anti").withColumn("band", band_of(py, band)), bands, px, py)
    within = within.filter(F.size("inside") > 0).select("cell_x", "cell_y", F.lit(False).alias("border"), F.col("inside").alias("codes"))
    return within.union(border.select("cell_x", "cell_y", F.lit(True), F.array().cast("array<string>")))


def containing_parts(
    points: DataFrame,
    boundaries: DataFrame,
    lon: str = "longitude",
    lat: str = "latitude",
    band: float = BAND_DEG,
    cell: float = CELL_DEG,
) -> DataFrame:
    """Add ``inside``: the codes (CD_MUN) of the municipalities whose boundary
    contains the point: inside a part's shell and none of its holes. Empty for a point
    inside none or without a finite point."""
    px, py = F.col(lon), F.col(lat)
    finite = has_finite_point(px, py)
    # written once, so that the joins are planned on the real sizes
    bands = materialize(band_index(boundaries, band), "band-index")
    cells = materialize(cell_index(boundaries, bands, cell, band), "cell-index")
    probe = spread(points).withColumns({"cell_x": F.when(finite, band_of(px, cell)), "cell_y": F.when(finite, band_of(py, cell))})
    probe = probe.join(cells, ["cell_x", "cell_y"], "left").withColumn("band", F.when(F.col("border"), band_of(py, band)))
    inside = F.when(F.col("border"), F.col("inside")).otherwise(F.coalesce("codes", F.array()))
    return inside_by_edges(probe, bands, px, py).withColumn("inside", inside).drop("cell_x", "cell_y", "border", "codes")


def positions_by_municipality(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Rows per containing municipality; rows inside none (or without a finite point)
    are counted in one row with NULL code and name."""
    tagged = containing_parts(df.select("longitude", "latitude"), boundaries)
    counts = tagged.select(F.explode_outer("inside").alias("CD_MUN")).groupBy("CD_MUN").agg(F.count("*").alias("total"))
    # the boundary layer is one row per municipality: its code and name are joined back
    names = boundaries.select("CD_MUN", "NM_MUN")
    return counts.join(names, "CD_MUN", "left").select("CD_MUN", "NM_MUN", "total")


def positions_outside(df: DataFrame, boundaries: DataFrame, name: str) -> DataFrame:
    """Rows with a finite point that lies inside none of the polygons named ``name``."""
    city = boundaries.filter(F.col("NM_MUN") == F.lit(name))
    rows = df.filter(has_finite_point())
    tagged = containing_parts(rows, city)
    return tagged.filter(F.size("inside") == 0).select(*df.columns)
