"""Vehicle trajectories: features from the previous report, day summaries, implausible
jumps, silences, trips, last positions and line changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_M, has_valid_point, haversine
from fleetlake.operators.filters import filter_line, valid_speed
from fleetlake.operators.sequence import millis_between, previous_values, seconds_between
from fleetlake.session import materialize

ORDER = ["datahora", "id"]


def line_features(df: DataFrame, line: str = "232") -> DataFrame:
    """Per report of ``line``: hour, weekday (1 Monday .. 7 Sunday), and the previous
    report of the same vehicle on this line (position, speed, gap in seconds)."""
    rows = filter_line(df, line)
    prev = F.struct("longitude", "latitude", "velocidade", "datahora")
    out = previous_values(rows, ["ordem"], ORDER, {"prev": prev})
    return out.select(
        "id",
        "ordem",
        "datahora",
        F.hour("datahora").cast("int").alias("hora"),
        (F.weekday("datahora") + 1).cast("int").alias("weekday"),
        "longitude",
        "latitude",
        "velocidade",
        F.col("prev.longitude").alias("prev_longitude"),
        F.col("prev.latitude").alias("prev_latitude"),
        F.col("prev.velocidade").alias("prev_velocidade"),
        seconds_between(F.col("prev.datahora"), F.col("datahora")).alias("gap_seconds"),
    )


def _path_pieces(valid: DataFrame, keys: list[str], bucket) -> DataFrame:
    """Per (keys, bucket) of rows with a valid point: the great-circle length through its
    consecutive points (km) and its first and last point, from one window over
    (keys, bucket) followed by an aggregate on the same partitioning."""
    point = F.struct("datahora", "longitude", "latitude")
    order = F.struct("datahora", "id")
    rows = valid.withColumn("_b", bucket)
    prev = F.lag(point).over(Window.partitionBy(*keys, "_b").orderBy("datahora", "id"))
    step = F.when(
        F.col("_prev").isNotNull(),
        haversine("_prev.longitude", "_prev.latitude", "longitude", "latitude", EARTH_RADIUS_KM),
    )
    return rows.withColumn("_prev", prev).groupBy(*keys, "_b").agg(
        F.sum(step).alias("_inside_km"),
        F.min_by(point, order).alias("_first_point"),
        F.max_by(point, order).alias("_last_point"),
    )


def _link_km(prev_point: str, point: str):
    return haversine(f"{prev_point}.longitude", f"{prev_point}.latitude", f"{point}.longitude", f"{point}.latitude", EARTH_RADIUS_KM)


def vehicle_day_summary(df: DataFrame) -> DataFrame:
    """Per (vehicle, day): reports, first and last report, stopped reports, mean valid
    speed and the great-circle length of the path through its valid points.

    Counts come from a partial aggregate. The path is split into hours: steps inside an
    hour come from one window over (vehicle, day, hour), and the link between an hour's
    last point and the next non-empty hour's first is added on the small per-hour table.
    """
    rows = df.filter(F.col("ordem").isNotNull())
    totals = rows.groupBy("ordem", "dia").agg(
        F.count("*").alias("reports"),
        F.min("datahora").alias("first_report"),
        F.max("datahora").alias("last_report"),
        F.count_if(F.col("velocidade") == 0).alias("stopped"),
        F.avg(F.when(valid_speed(), F.col("velocidade"))).alias("mean_speed"),
    )
    pieces = _path_pieces(rows.filter(has_valid_point()), ["ordem", "dia"], F.hour("datahora"))
    w = Window.partitionBy("ordem", "dia").orderBy("_b")
    pieces = pieces.withColumn("_prev_point", F.lag("_last_point").over(w))
    link = F.when(F.col("_prev_point").isNotNull(), _link_km("_prev_point", "_first_point"))
    lengths = pieces.groupBy("ordem", "dia").agg(
        (F.coalesce(F.sum("_inside_km"), F.lit(0.0)) + F.coalesce(F.sum(link), F.lit(0.0))).alias("distance_km")
    )
    out = totals.join(lengths, ["ordem", "dia"], "left")
    return out.withColumn("distance_km", F.coalesce("distance_km", F.lit(0.0)))


def jump_outliers(df: DataFrame, max_kmh: float = 120.0) -> DataFrame:
    """Reports whose distance from the vehicle's previous valid report implies more than
    ``max_kmh``; reports at the same time as the previous one are never returned."""
    rows = df.filter(F.col("ordem").isNotNull() & has_valid_point())
    prev = F.struct("id", "datahora", "longitude", "latitude")
    seq = previous_values(rows, ["ordem"], ORDER, {"prev": prev})
    out = seq.filter(F.col("prev").isNotNull()).select(
        "id",
        "ordem",
        "datahora",
        F.col("prev.id").alias("prev_id"),
        haversine("prev.longitude", "prev.latitude", "longitude", "latitude", EARTH_RADIUS_M).alias("distance_m"),
        seconds_between(F.col("prev.datahora"), F.col("datahora")).alias("gap_seconds"),
    )
    out = out.withColumn("implied_kmh", F.col("distance_m") / F.col("gap_seconds") * F.lit(3.6))
    return out.filter((F.col("gap_seconds") > 0) & (F.col("implied_kmh") > max_kmh))


def _silence_bucket(minutes: float):
    """Buckets exactly ``minutes`` long: inside one, two reports are always closer than
    ``minutes``, so a longer silence can only fall between buckets."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(millis_between(epoch, F.col("datahora")) / F.lit(int(minutes * 60000)))


def _bucket_spans(rows: DataFrame, minutes: float) -> DataFrame:
    """Per (vehicle, bucket): reports and first and last time, by a partial aggregate."""
    return rows.groupBy("ordem", _silence_bucket(minutes).alias("_b")).agg(
        F.count("*").alias("_n"), F.min("datahora").alias("_first"), F.max("datahora").alias("_last")
    )


def report_gaps(df: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Silences longer than ``minutes`` between consecutive report times of a vehicle.

    Such a silence always separates two buckets of ``minutes``, so it is found on the
    per-bucket summary: the last time of one non-empty bucket against the first of the
    next. Rows are only partially aggregated; no row-level window is needed.
    """
    spans = _bucket_spans(df.filter(F.col("ordem").isNotNull()), minutes)
    prev_last = F.lag("_last").over(Window.partitionBy("ordem").orderBy("_b"))
    spans = spans.withColumn("gap_start", prev_last)
    gap_ms = millis_between(F.col("gap_start"), F.col("_first"))
    return spans.filter(gap_ms > F.lit(minutes * 60000)).select(
        "ordem",
        "gap_start",
        F.col("_first").alias("gap_end"),
        (gap_ms.cast("double") / 60000.0).alias("gap_minutes"),
    )


def trip_segments(df: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Trips: runs of a vehicle's reports separated by silences over ``minutes``, with span,
    reports and the great-circle length through the trip's valid points.

    Trips are decided on per-bucket summaries (a bucket of ``minutes`` never holds a
    silence that long): a bucket starts a trip when the previous non-empty bucket ended
    more than ``minutes`` before it began. Distances add the steps between consecutive
    valid points inside each bucket (one window over (vehicle, bucket)) and the link from
    the trip's previous valid point to a bucket's first one.
    """
    rows = df.filter(F.col("ordem").isNotNull())
    spans = _bucket_spans(rows, minutes)
    inside = _path_pieces(rows.filter(has_valid_point()), ["ordem"], _silence_bucket(minutes))
    w = Window.partitionBy("ordem").orderBy("_b")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    summary = spans.join(inside, ["ordem", "_b"], "left")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(w))
    starts = F.col("_prev_last").isNull() | (
        millis_between(F.col("_prev_last"), F.col("_first")) > F.lit(minutes * 60000)
    )
    summary = summary.withColumn("_start", F.when(starts, F.col("_first")))
    summary = summary.withColumn("trip_start", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    summary = summary.withColumn("_carried", F.last("_last_point", ignorenulls=True).over(before))
    link = F.when(
        F.col("_first_point").isNotNull()
        & F.col("_carried").isNotNull()
        & (F.col("_carried.datahora") >= F.col("trip_start")),
        _link_km("_carried", "_first_point"),
    )
    return summary.groupBy("ordem", "trip_start").agg(
        F.max("_last").alias("trip_end"),
        F.sum("_n").cast("bigint").alias("reports"),
        (F.coalesce(F.sum("_inside_km"), F.lit(0.0)) + F.coalesce(F.sum(link), F.lit(0.0))).alias("distance_km"),
    )


def latest_position(df: DataFrame) -> DataFrame:
    """Each vehicle's report with the greatest time (ties: greatest id).

    A hash aggregate finds each vehicle's last time; only the reports at that time are compared
    further, so no vehicle's history is sorted."""
    cols = ["id", "linha", "velocidade", "datahora", "longitude", "latitude"]
    rows = df.filter(F.col("ordem").isNotNull()).select("ordem", *cols)
    last = materialize(rows.groupBy(F.col("ordem").alias("vehicle")).agg(F.max("datahora").alias("last")), "last-times")
    at_last = rows.join(last, (rows["ordem"] == last["vehicle"]) & rows["datahora"].eqNullSafe(last["last"]))
    best = at_last.groupBy("ordem").agg(
        F.max_by(F.struct(*cols), F.struct("datahora", "id")).alias("r")
    )
    return best.select("ordem", *[F.col(f"r.{c}").alias(c) for c in cols])


def line_changes(df: DataFrame) -> DataFrame:
    """Vehicles reporting two or more distinct lines on one day, with those lines."""
    groups = df.filter(F.col("ordem").isNotNull()).groupBy("ordem", "dia").agg(
        F.sort_array(F.collect_set("linha")).alias("lines"), F.count("*").alias("reports")
    )
    return groups.filter(F.size("lines") >= 2)
