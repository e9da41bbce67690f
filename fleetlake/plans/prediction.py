"""Where will a bus be? Baseline and learned predictions of a requested report's position.

* Baseline: the mean position of the request's line at that hour of day over the
  training period (before the hold-out start), else the line's mean.
* Model: the baseline plus a learned, time-decayed share of how far the same vehicle's
  last earlier report sat from its own baseline. The vehicle's last report strictly before
  the requested time is found with the bucketed sequence helper, so no vehicle's history
  lands in one task. Coefficients are fitted by weighted least squares per axis, from one
  aggregate of sums of products over all training rows. Far offsets weigh less the farther
  they are, so a few stray reports do not decide the fit, and none is left out.

Errors are great-circle distances in metres on a sphere of radius 6,371 km.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_M, has_finite_point, has_valid_point, haversine
from fleetlake.functions.time import wall_clock
from fleetlake.operators.sequence import previous_values, seconds_between
from fleetlake.schema import HOLDOUT_START
from fleetlake.session import materialize

# Decay times (seconds) of the vehicle's last offset from its baseline.
DECAYS = (60.0, 300.0, 1800.0, 7200.0)
# Distance from the baseline at which a report's weight has fallen to a half.
HALF_WEIGHT_M = 5_000.0
# Added to the diagonal of the normal equations, per unit of weight, so that they can be solved.
RIDGE = 1e-9


def training_rows(positions: DataFrame, holdout: dt.datetime = HOLDOUT_START) -> DataFrame:
    """Reports before the hold-out with a finite point; ``dia`` prunes partitions."""
    before = positions.filter(F.col("dia") <= F.lit(holdout.date()))
    return before.filter((F.col("datahora") < wall_clock(holdout)) & has_finite_point())


def line_hour_means(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mean position per (line, hour), per line, and over all training rows.

    The training rows are aggregated once, to sums per line and hour that are written to the
    work folder; the means are rolled up from those.
    """
    sums = train.groupBy("linha", F.hour("datahora").alias("hora")).agg(
        F.sum("longitude").alias("lon"), F.sum("latitude").alias("lat"), F.count("*").alias("n")
    )
    sums = materialize(sums, "line-hour-sums")
    rows = sums.filter(F.col("linha").isNotNull())

    def mean(axis: str) -> Column:
        return F.try_divide(F.sum(axis), F.sum("n"))

    by_hour = rows.groupBy("linha", "hora").agg(mean("lon").alias("lh_lon"), mean("lat").alias("lh_lat"))
    by_line = rows.groupBy("linha").agg(mean("lon").alias("l_lon"), mean("lat").alias("l_lat"))
    return by_hour, by_line, sums.agg(mean("lon").alias("g_lon"), mean("lat").alias("g_lat"))


def with_baseline(requests: DataFrame, means: tuple[DataFrame, DataFrame, DataFrame], overall: bool = False) -> DataFrame:
    """Add ``base_lon``, ``base_lat``: line-hour mean, else line mean (else, with
    ``overall``, the mean of all training rows: a one-row table read as two numbers)."""
    by_hour, by_line, everything = means
    out = requests.withColumn("hora", F.hour("datahora"))
    out = out.join(by_hour, ["linha", "hora"], "left")
    out = out.join(by_line, ["linha"], "left")
    lon = F.coalesce("lh_lon", "l_lon")
    lat = F.coalesce("lh_lat", "l_lat")
    if overall:
        g = everything.first()
        lon, lat = F.coalesce(lon, F.lit(g.g_lon)), F.coalesce(lat, F.lit(g.g_lat))
    out = out.withColumn("base_lon", lon).withColumn("base_lat", lat)
    return out.drop("hora", "lh_lon", "lh_lat", "l_lon", "l_lat")


def predict_baseline(positions: DataFrame, requests: DataFrame, holdout: dt.datetime = HOLDOUT_START) -> DataFrame:
    """``(id, longitude, latitude)`` per request; NULL when its line has no training row."""
    out = with_baseline(requests, line_hour_means(training_rows(positions, holdout)))
    return out.select("id", F.col("base_lon").alias("longitude"), F.col("base_lat").alias("latitude"))


def request_days(requests: DataFrame) -> tuple[dt.date, dt.date] | None:
    """First and last day of the requests (one small aggregate)."""
    row = requests.agg(F.min(F.to_date("datahora")).alias("lo"), F.max(F.to_date("datahora")).alias("hi")).first()
    if row.lo is None:
        return None
    return row.lo, row.hi


def _in_days(positions: DataFrame, days: tuple[dt.date, dt.date] | None) -> DataFrame:
    """Positions of a day range, read from those ``dia`` partitions only."""
    if days is None:
        return positions.limit(0)
    return positions.filter(F.col("dia").between(F.lit(days[0]), F.lit(days[1])))


def _truth_for(positions: DataFrame, requests: DataFrame) -> DataFrame:
    """The reported point of each requested id, reading only the requests' days."""
    keys = requests.select("id", F.to_date("datahora").alias("dia"))
    rows = _in_days(positions, request_days(requests)).select(
        "id", "dia", F.col("longitude").alias("t_lon"), F.col("latitude").alias("t_lat")
    )
    return rows.join(keys, ["id", "dia"], "left_semi").drop("dia")


def evaluate(predictions: DataFrame, positions: DataFrame, requests: DataFrame) -> DataFrame:
    """``(n, mean_error_m, rms_error_m)`` over predictions with a non-NULL point whose
    reported point is finite with |latitude| <= 90; both errors NULL when n = 0."""
    truth = _truth_for(positions, requests)
    pairs = predictions.join(truth, "id")
    scored = pairs.filter(
        F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
        & has_finite_point("t_lon", "t_lat") & (F.abs(F.col("t_lat")) <= 90)
    )
    err = haversine("longitude", "latitude", "t_lon", "t_lat", EARTH_RADIUS_M)
    return scored.select(err.alias("e")).agg(
        F.count("*").alias("n"),
        F.avg("e").alias("mean_error_m"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rms_error_m"),
    )


def _last_report_before(history: DataFrame, targets: DataFrame) -> DataFrame:
    """For each target row (``id, ordem, datahora``), the vehicle's last valid report
    strictly earlier than its time, as ``prev`` {datahora, longitude, latitude}."""
    point = F.struct("datahora", "longitude", "latitude")
    hist = history.filter(has_valid_point()).select(
        "ordem", "datahora", "id", F.lit(1).alias("_kind"), point.alias("_p")
    )
    tgt = targets.select("ordem", "datahora", "id", F.lit(0).alias("_kind"), F.lit(None).cast(hist.schema["_p"].dataType).alias("_p"))
    # a target sorts before reports of the same instant, so only strictly earlier ones precede it
    seq = previous_values(hist.unionByName(tgt), ["ordem"], ["datahora", "_kind", "id"], {"prev": F.col("_p")})
    return seq.filter(F.col("_kind") == 0).select("id", "prev")


def _weight(lon: str, lat: str) -> Column:
    """From 1 at the baseline towards 0 far away from it."""
    far = haversine(lon, lat, "base_lon", "base_lat", EARTH_RADIUS_M) / HALF_WEIGHT_M
    return 1 / (1 + far * far)


def _features(df: DataFrame) -> DataFrame:
    """Decayed, weighted offsets of the last earlier report from the baseline, per axis."""
    gap = seconds_between(F.col("prev.datahora"), F.col("datahora"))
    df = df.withColumn("prev_weight", _weight("prev.longitude", "prev.latitude"))
    cols = {}
    for axis, p, b in (("lon", "prev.longitude", "base_lon"), ("lat", "prev.latitude", "base_lat")):
        for tau in DECAYS:
            value = F.col("prev_weight") * (F.col(p) - F.col(b)) * F.exp(-gap / F.lit(tau))
            cols[f"f_{axis}_{int(tau)}"] = F.coalesce(value, F.lit(0.0))
    return df.withColumns(cols)


def _feature_names(axis: str) -> list[str]:
    return [f"f_{axis}_{int(t)}" for t in DECAYS]


def _product_sums(axis: str) -> Column:
    """Weighted sums of the products of every two of the features and the target of one axis."""
    names = [*_feature_names(axis), f"t_{axis}"]
    return F.array(*(F.sum(F.col("weight") * F.col(a) * F.col(b)) for a in names for b in names)).alias(axis)


def train_model(
    spark: SparkSession,
    positions: DataFrame,
    model_dir: str,
    holdout: dt.datetime = HOLDOUT_START,
) -> DataFrame:
    """Fit the decay coefficients on the training period and save them, with the baseline's
    means, below ``model_dir``. Returns one row per axis with coefficients and training fit
    (both weighted by distance from the baseline)."""
    train = training_rows(positions, holdout).filter(
        F.col("ordem").isNotNull() & F.col("linha").isNotNull() & has_valid_point()
    )
    base = f"{model_dir}/means"
    for name, table in zip(("line_hour", "line", "overall"), line_hour_means(train)):
        table.write.mode("overwrite").parquet(f"{base}/{name}")
    means = tuple(spark.read.parquet(f"{base}/{name}") for name in ("line_hour", "line", "overall"))
    prev = previous_values(
        train, ["ordem"], ["datahora", "id"], {"prev": F.struct("datahora", "longitude", "latitude")}
    )
    rows = _features(with_baseline(prev, means)).withColumns({
        "weight": _weight("longitude", "latitude"),
        "t_lon": F.col("longitude") - F.col("base_lon"),
        "t_lat": F.col("latitude") - F.col("base_lat"),
    })
    sums = rows.agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), *map(_product_sums, ("lon", "lat"))).first()
    report, k = [], len(DECAYS)
    for axis in ("lon", "lat"):
        fit, error = np.zeros(k), None
        if sums.n:
            products = np.array(sums[axis]).reshape(k + 1, k + 1)
            fit = np.linalg.solve(products[:k, :k] + RIDGE * sums.weight * np.eye(k), products[:k, k])
            last = np.append(-fit, 1.0)
            error = float(np.sqrt(max(0.0, last @ products @ last) / sums.weight))
        report.append((axis, fit.tolist(), sums.n, error, f"{model_dir}/coefficients"))
    report = spark.createDataFrame(
        report, "axis string, coefficients array<double>, train_rows bigint, train_rmse_deg double, model_path string"
    )
    report.write.mode("overwrite").parquet(f"{model_dir}/coefficients")
    return report


def predict_model(
    spark: SparkSession,
    positions: DataFrame,
    requests: DataFrame,
    model_dir: str,
) -> DataFrame:
    """``(id, longitude, latitude)`` for every request, from the saved model.

    The last earlier report is sought in the whole history of the requested vehicles, however
    long a vehicle was silent.
    """
    means = tuple(spark.read.parquet(f"{model_dir}/means/{name}") for name in ("line_hour", "line", "overall"))
    days = request_days(requests)
    history = positions.filter(F.col("dia") <= F.lit(days[1])) if days else positions.limit(0)
    history = history.join(requests.select("ordem").distinct(), "ordem", "left_semi")
    prev = _last_report_before(history, requests.select("id", "ordem", "datahora"))
    rows = _features(with_baseline(requests.join(prev, "id", "left"), means, overall=True))
    saved = spark.read.parquet(f"{model_dir}/coefficients").collect()  # one row per axis
    offset = {r.axis: sum(F.col(name) * c for name, c in zip(_feature_names(r.axis), r.coefficients)) for r in saved}
    return rows.select(
        "id",
        (F.col("base_lon") + offset["lon"]).alias("longitude"),
        (F.col("base_lat") + offset["lat"]).alias("latitude"),
    )
