"""Copies of positions tables stored by place, for readers that want one part of the map.

Rows are laid out along a curve that visits the quarters of the map, then their quarters, and so on,
so rows close on the map mostly share a file. Parquet keeps the range of coordinates of every file
and row group, and Spark skips those outside the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import has_valid_point
from fleetlake.schema import POSITIONS_SCHEMA

BITS = 16  # halvings of each axis: steps of about 600 m by 300 m
ROWS_PER_FILE, LEAST_FILES = 2_000_000, 32


def spaced_bits(number: Column) -> Column:
    """A number of 16 bits with a free bit after each."""
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        number = number.bitwiseOR(F.shiftleft(number, shift)).bitwiseAND(F.lit(mask))
    return number


def place_key(lon: str = "longitude", lat: str = "latitude") -> Column:
    """The point's place along the curve; NULL for a point that is not on the map."""
    step = lambda share: F.least(F.floor(share * 2**BITS), F.lit(2**BITS - 1)).cast("bigint")
    x, y = step((F.col(lon) + 180) / 360), step((F.col(lat) + 90) / 180)
    return F.when(has_valid_point(lon, lat), spaced_bits(x) + 2 * spaced_bits(y))


def write_by_place(df: DataFrame, path: str) -> None:
    """Write every row of a positions table, unchanged, to ``path`` in order of place.

    Ties are split by id, so a crowded place spreads over several files."""
    files = max(LEAST_FILES, df.count() // ROWS_PER_FILE)
    placed = df.withColumn("place", place_key()).repartitionByRange(files, "place", "id")
    placed.sortWithinPartitions("place", "id").drop("place").write.parquet(path)


def read_window(spark: SparkSession, path: str, west: float, east: float, south: float, north: float) -> DataFrame:
    """The rows within a window in degrees, edges included."""
    rows = spark.read.schema(POSITIONS_SCHEMA).parquet(path)
    return rows.filter(F.col("longitude").between(west, east) & F.col("latitude").between(south, north))
