"""Aggregate profiles of the positions table: counts by line, vehicle, day and hour,
speed statistics, data quality and approximate dashboards.

All are partial-then-final aggregates: each task combines its own rows before the
shuffle, so a busy line or vehicle never sends all its rows to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import has_finite_point
from fleetlake.functions.time import calendar
from fleetlake.operators.filters import allowed_line, speed_outlier, valid_speed
from fleetlake.schema import ALLOWED_LINES, REPORT_KEY


def distinct_lines(df: DataFrame) -> DataFrame:
    return df.select("linha").distinct()


def count_by_line(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("linha")
        .agg(F.count("*").alias("total_registros"))
        .orderBy(F.desc("total_registros"))
    )


def time_extent(df: DataFrame) -> DataFrame:
    return df.agg(F.min("datahora").alias("primeira_data"), F.max("datahora").alias("ultima_data"))


def speed_stats(df: DataFrame) -> DataFrame:
    return df.agg(
        F.min("velocidade").alias("velocidade_minima"),
        F.max("velocidade").alias("velocidade_maxima"),
        F.avg("velocidade").alias("velocidade_media"),
    )


def count_by_vehicle(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("ordem")
        .agg(F.count("*").alias("total_por_onibus"))
        .orderBy(F.desc("total_por_onibus"))
    )


def count_stopped(df: DataFrame) -> DataFrame:
    return df.agg(F.count_if(F.col("velocidade") == 0).alias("total_parados"))


def count_by_day(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(F.to_date("datahora").alias("dia"))
        .agg(F.count("*").alias("total"))
        .orderBy("dia")
    )


def count_by_hour(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(F.hour("datahora").cast("int").alias("hora"))
        .agg(F.count("*").alias("total"))
        .orderBy("hora")
    )


def count_by_line_day(df: DataFrame) -> DataFrame:
    return df.groupBy("linha", "dia").agg(F.count("*").alias("total"))


def top_lines(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest lines; ties by line text ascending, NULL last (a fixed answer)."""
    return (
        df.groupBy("linha")
        .agg(F.count("*").alias("total"))
        .orderBy(F.desc("total"), F.asc_nulls_last("linha"))
        .limit(k)
    )


def filter_counts(df: DataFrame, lines=ALLOWED_LINES) -> DataFrame:
    """Rows before and after the allow-list, in one pass."""
    return df.agg(
        F.count("*").alias("total_rows"),
        F.count_if(allowed_line(lines)).alias("kept_rows"),
    )


def day_occupancy(spark: SparkSession, df: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Rows per calendar day from ``start`` to ``end``, empty days as 0.

    Only the ``dia`` partitions of the range are read; the calendar is a bounded number of
    days, so its join is broadcast.
    """
    counts = (
        df.filter(F.col("dia").between(F.lit(start), F.lit(end)))
        .groupBy(F.to_date("datahora").alias("dia"))
        .agg(F.count("*").alias("total"))
    )
    days = calendar(spark, start, end)
    return (
        days.join(F.broadcast(counts), "dia", "left")  # one row per day of the range
        .select("dia", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"))
        .orderBy("dia")
    )


def hourly_counts(df: DataFrame) -> DataFrame:
    """Rows per hour of day 0-23 of ``datahora``, in hour order."""
    return count_by_hour(df)


def speed_histogram(df: DataFrame, width: int = 10) -> DataFrame:
    """Rows per speed bin ``[k*width, (k+1)*width)``; NULL and NaN speeds are left out."""
    v = F.col("velocidade")
    binned = df.filter(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    bin_start = (F.floor(v / F.lit(float(width))) * F.lit(width)).cast("bigint")
    return binned.groupBy(bin_start.alias("bin_start")).agg(F.count("*").alias("reports"))


def line_hour_profile(df: DataFrame) -> DataFrame:
    """Per (line, hour of day): reports, distinct vehicles and mean valid speed."""
    return df.groupBy("linha", F.hour("datahora").cast("int").alias("hora")).agg(
        F.count("*").alias("reports"),
        F.count_distinct("ordem").alias("vehicles"),
        F.avg(F.when(valid_speed(), F.col("velocidade"))).alias("mean_speed"),
    )


def data_quality_by_day(df: DataFrame) -> DataFrame:
    """Daily data-quality counts, reloaded copies included, with one shuffle of the rows.

    Rows are first grouped by day and report key: every row of such a group shares line,
    speed and point, so each per-row check is the group's count times one flag, and the
    repeated rows of the group are its count minus one.
    """
    lon, lat, v = F.col("longitude"), F.col("latitude"), F.col("velocidade")
    no_point = lon.isNull() | lat.isNull() | F.isnan(lon) | F.isnan(lat)
    bad_point = has_finite_point() & ((F.abs(lat) > 90) | (F.abs(lon) > 180))
    groups = df.groupBy("dia", *REPORT_KEY).agg(F.count("*").alias("n"))

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))).cast("bigint")

    return groups.groupBy("dia").agg(
        F.sum("n").cast("bigint").alias("total"),
        rows_where(F.col("linha").isNull()).alias("null_line"),
        rows_where(no_point).alias("no_point"),
        rows_where(bad_point).alias("bad_point"),
        rows_where(F.coalesce(speed_outlier(), F.lit(False))).alias("speed_outliers"),
        rows_where(v.isNull()).alias("null_speed"),
        rows_where(F.coalesce(v == 0, F.lit(False))).alias("stopped"),
        F.sum(F.col("n") - 1).cast("bigint").alias("repeated"),
    )


def approx_distinct_vehicles(df: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per (line, day).

    ``rsd`` 0.02 gives about 1.6% standard error from a 4096-register sketch (about 3 KB
    per group), so nearly every group is within 5% and all well within 15%; small groups
    are counted almost exactly by the sketch's linear-counting range.
    """
    return df.groupBy("linha", "dia").agg(
        F.approx_count_distinct("ordem", rsd).cast("bigint").alias("vehicles")
    )


def approx_speed_quantiles(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of valid speed per line (Greenwald-Khanna sketch).

    ``accuracy`` 1000 bounds the rank error at n/1000, a tenth of the 1% allowed, with
    sketches small enough to merge cheaply across tasks.
    """
    v = F.col("velocidade")
    valid = df.filter(valid_speed())
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("linha").agg(q.alias("q")).select(
        "linha",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def fleet_daily_activity(df: DataFrame) -> DataFrame:
    """Per day: reports, vehicles and lines that reported, and the share of stopped reports."""
    return df.groupBy("dia").agg(
        F.count("*").alias("reports"),
        F.count_distinct("ordem").alias("vehicles"),
        F.count_distinct("linha").alias("lines"),
        (F.count_if(F.col("velocidade") == 0) / F.count("*")).alias("stopped_share"),
    )
