"""Points and grids: georeferencing, Web Mercator, grid cells and grid-based filters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import MERCATOR_RADIUS_M, grid_cell, mercator_x, mercator_y
from fleetlake.session import materialize


def georeference(df: DataFrame, srid: int = 4326) -> DataFrame:
    """Add ``geom = {x: longitude, y: latitude, srid}``; NULL when a coordinate is NULL.

    Nothing is transformed or checked: the SRID is a label.
    """
    lon, lat = F.col("longitude"), F.col("latitude")
    point = F.struct(lon.alias("x"), lat.alias("y"), F.lit(srid).cast("int").alias("srid"))
    return df.withColumn("geom", F.when(lon.isNotNull() & lat.isNotNull(), point))


def project_positions(df: DataFrame) -> DataFrame:
    """``(id, x, y)`` in Web Mercator; NULL where the projection is undefined."""
    return df.select("id", mercator_x().alias("x"), mercator_y().alias("y"))


def with_cells(df: DataFrame, cell: float = 500.0) -> DataFrame:
    """Add ``cell_x``, ``cell_y``: the square Mercator cell of side ``cell`` of each row."""
    x, y = mercator_x(), mercator_y()
    return df.withColumn("cell_x", grid_cell(x, cell)).withColumn("cell_y", grid_cell(y, cell))


def located(df: DataFrame, cell: float = 500.0) -> DataFrame:
    """Rows with a defined Mercator point, with their cells."""
    return with_cells(df, cell).filter(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull())


def density_map(df: DataFrame, cell: float = 500.0) -> DataFrame:
    """Rows per occupied cell: a table small enough to draw in place of every point."""
    return located(df, cell).groupBy("cell_x", "cell_y").agg(F.count("*").alias("total"))


def stopped_density_map(df: DataFrame, cell: float = 500.0) -> DataFrame:
    return density_map(df.filter(F.col("velocidade") == 0), cell)


def grid_support(df: DataFrame, cell: float = 500.0) -> DataFrame:
    """Reports and distinct vehicles per (line, cell); NULL lines form one group."""
    return (
        located(df, cell)
        .groupBy("linha", "cell_x", "cell_y")
        .agg(F.count("*").alias("reports"), F.count_distinct("ordem").alias("vehicles"))
    )


def cell_speed_profile(df: DataFrame, cell: float = 500.0) -> DataFrame:
    """Per (cell, hour of day): reports, distinct vehicles and mean valid speed, a map of
    where and when traffic is slow. Speeds outside 0-120 and NaN are left out of the mean."""
    valid = F.col("velocidade").between(0, 120) & ~F.isnan("velocidade")
    return located(df, cell).groupBy("cell_x", "cell_y", F.hour("datahora").cast("int").alias("hora")).agg(
        F.count("*").alias("reports"),
        F.count_distinct("ordem").alias("vehicles"),
        F.avg(F.when(valid, F.col("velocidade"))).alias("mean_speed"),
    )


def keep_rows_in_cells(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows whose (linha, cell_x, cell_y) is in ``cells``; NULL lines match NULL.

    The cell list is broadcast when its size is checked small; otherwise both sides are
    shuffled and AQE splits a hot cell's partition.
    """
    keyed = cells.select(
        F.col("linha").isNull().alias("_null_line"),
        F.coalesce("linha", F.lit("")).alias("_line"),
        "cell_x",
        "cell_y",
    )
    probe = rows.withColumn("_null_line", F.col("linha").isNull()).withColumn(
        "_line", F.coalesce("linha", F.lit(""))
    )
    kept = probe.join(keyed, ["_null_line", "_line", "cell_x", "cell_y"], "left_semi")
    return kept.drop("_null_line", "_line")


def grid_outlier_filter(df: DataFrame, cell: float = 500.0, min_count: int = 3) -> DataFrame:
    """Drop rows in cells their own line visits fewer than ``min_count`` times.

    Support is counted with a partial aggregate, so a busy cell never gathers its rows in
    one task before the count; only the (line, cell) keys that pass are joined back.
    """
    rows = located(df, cell)
    dense = grid_support(df, cell).filter(F.col("reports") >= min_count).select("linha", "cell_x", "cell_y")
    # written once: the join's size check and the join itself then read the same small table
    # instead of aggregating the whole table twice
    dense = materialize(dense, "dense-cells")
    return keep_rows_in_cells(rows, dense).select(*df.columns)


def map_tile_counts(df: DataFrame, levels: int = 16) -> DataFrame:
    """Reports per web map tile at every zoom level from 0 to ``levels``: ``zoom, tile_x, tile_y,
    reports``. Reports are counted once, at the finest level; a tile of a coarser level adds up the
    tiles it covers."""
    half = math.pi * MERCATOR_RADIUS_M
    tile = lambda way: F.floor(way / (2 * half) * 2**levels).cast("bigint")
    inside = lambda name: F.col(name).between(0, 2**levels - 1)
    rows = df.select(tile(mercator_x() + half).alias("x"), tile(half - mercator_y()).alias("y"))
    finest = rows.filter(inside("x") & inside("y")).groupBy("x", "y").agg(F.count("*").alias("n"))
    zooms = finest.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("zoom"))
    up = lambda name: F.call_function("shiftright", F.col(name), F.lit(levels) - F.col("zoom"))
    return zooms.groupBy("zoom", up("x").alias("tile_x"), up("y").alias("tile_y")).agg(F.sum("n").alias("reports"))
