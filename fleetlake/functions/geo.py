"""Geodesy as column expressions: finiteness checks, Web Mercator and haversine."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius of Web Mercator (EPSG:3857), metres.
MERCATOR_RADIUS_M = 6378137.0
# Mean Earth radius used for great-circle distances, metres.
EARTH_RADIUS_M = 6371000.0
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: Column | str) -> Column:
    """True when the value is not NULL, not NaN and not infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def has_finite_point(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    return is_finite(lon) & is_finite(lat)


def has_valid_point(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """A point that is finite and on the globe: |latitude| <= 90 and |longitude| <= 180."""
    lon, lat = _col(lon), _col(lat)
    return has_finite_point(lon, lat) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def mercator_defined(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """Web Mercator is defined for finite points strictly between the poles."""
    lon, lat = _col(lon), _col(lat)
    return has_finite_point(lon, lat) & (F.abs(lat) < 90)


def mercator_x(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    lon, lat = _col(lon), _col(lat)
    return F.when(mercator_defined(lon, lat), F.lit(MERCATOR_RADIUS_M) * F.radians(lon))


def mercator_y(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    lon, lat = _col(lon), _col(lat)
    # asinh(tan(phi)) equals ln(tan(pi/4 + phi/2)) and is exactly 0 on the equator
    y = F.lit(MERCATOR_RADIUS_M) * F.asinh(F.tan(F.radians(lat)))
    return F.when(mercator_defined(lon, lat), y)


def grid_cell(coord: Column, cell: float) -> Column:
    """Index of the square cell of side ``cell`` holding a Mercator coordinate."""
    return F.floor(coord / F.lit(float(cell))).cast("bigint")


def globe_axes() -> list[Column]:
    """The point's three coordinates through the globe, in metres. Points at most d metres apart
    differ by at most d in each, also at the poles and across the date line."""
    lon, lat = F.radians("longitude"), F.radians("latitude")
    return [F.lit(EARTH_RADIUS_M) * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def boxes(axes: list[Column], reach: list[float], side: list[float], neighbours: bool) -> list[Column]:
    """The box that holds a point, one number per axis; with ``neighbours``, an array per axis of all
    boxes with points within reach. Boxes must be wider than the reach."""
    box = lambda value, width: F.floor(value / width).cast("bigint")
    if not neighbours:
        return [box(a, s) for a, s in zip(axes, side)]
    return [F.sequence(box(a - r, s), box(a + r, s)) for a, r, s in zip(axes, reach, side)]


def haversine(
    lon1: Column | str,
    lat1: Column | str,
    lon2: Column | str,
    lat2: Column | str,
    radius: float = EARTH_RADIUS_M,
) -> Column:
    """Great-circle distance between two points given in degrees, in units of ``radius``."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # least() guards asin against rounding just above 1
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
