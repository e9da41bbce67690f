"""Row filters over positions: speed bounds, line lists and time ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import wall_clock
from fleetlake.schema import ALLOWED_LINES, SPEED_MAX, SPEED_MIN


def speed_outlier(lo: float = SPEED_MIN, hi: float = SPEED_MAX, col: str = "velocidade") -> Column:
    """True below ``lo`` or above ``hi`` (NaN counts as above); NULL for a NULL speed."""
    v = F.col(col)
    return (v < lo) | (v > hi) | F.isnan(v)


def valid_speed(lo: float = SPEED_MIN, hi: float = SPEED_MAX, col: str = "velocidade") -> Column:
    """True for a speed within ``[lo, hi]``; NaN and NULL are not valid."""
    v = F.col(col)
    return v.between(lo, hi) & ~F.isnan(v)


def speed_outliers(df: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    return df.filter(speed_outlier(lo, hi))


def remove_speed_outliers(df: DataFrame, lo: float = SPEED_MIN, hi: float = SPEED_MAX) -> DataFrame:
    """The complement of ``speed_outliers``: NULL speeds stay."""
    return df.filter(~F.coalesce(speed_outlier(lo, hi), F.lit(False)))


def filter_line(df: DataFrame, line: str) -> DataFrame:
    """Rows whose line text equals ``line`` exactly."""
    return df.filter(F.col("linha") == F.lit(line))


def allowed_line(lines=ALLOWED_LINES, col: str = "linha") -> Column:
    """True for a line on the list (exact text); NULL lines are not on it."""
    return F.coalesce(F.col(col).cast("string").isin(list(lines)), F.lit(False))


def keep_lines(df: DataFrame, lines=ALLOWED_LINES) -> DataFrame:
    """Keep the rows of listed lines, dropping NULL lines.

    A Python list becomes an IN-set predicate that reaches the Parquet scan; a one-column
    DataFrame of lines is semi-joined, and broadcast by Spark while it is small.
    """
    if isinstance(lines, DataFrame):
        return df.filter(F.col("linha").isNotNull()).join(lines.select("linha"), "linha", "left_semi")
    return df.filter(allowed_line(lines))


def day_range_for(start: dt.datetime, end: dt.datetime) -> tuple[dt.date, dt.date]:
    """The days a half-open time range ``[start, end)`` touches."""
    last = end - dt.timedelta(microseconds=1)
    return start.date(), last.date()


def filter_time_range(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``start <= datahora < end``, plus the matching range on ``dia`` so only the
    partitions the range touches are read."""
    first, last = day_range_for(start, end)
    ts_start, ts_end = wall_clock(start), wall_clock(end)
    out = df
    if "dia" in df.columns:
        out = out.filter(F.col("dia").between(F.lit(first), F.lit(last)))
    return out.filter((F.col("datahora") >= ts_start) & (F.col("datahora") < ts_end))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows whose latitude, longitude or time is NULL or NaN (infinity stays)."""
    return df.dropna(subset=["latitude", "longitude", "datahora"])
