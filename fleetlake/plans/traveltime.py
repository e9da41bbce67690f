"""How long a bus of a line needs from one place to another, learned from earlier rides.

The model is a small table of median minutes by line and distance, in steps that grow with the
distance. Where a line has too few rides of that length, the median of all lines answers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import haversine, mercator_defined
from fleetlake.functions.time import wall_clock
from fleetlake.operators.sequence import millis_between, previous_values
from fleetlake.schema import HOLDOUT_START

LONGEST = 30.0  # minutes between the two reports of a ride
LEAST_RIDES = 5
STEPS_PER_E = 6  # distance steps while the distance grows by the factor e


def rides(df: DataFrame) -> DataFrame:
    """Pairs of consecutive located reports of a vehicle on one line, at most half an hour apart:
    ``id`` (of the second report), ``linha, ended, metres, minutes``."""
    somewhere = mercator_defined() & ~((F.col("longitude") == 0) & (F.col("latitude") == 0))
    rows = df.filter(F.col("ordem").isNotNull() & F.col("linha").isNotNull() & somewhere)
    rows = rows.select("id", "ordem", "linha", "datahora", "longitude", "latitude")
    last = F.struct("linha", "datahora", "longitude", "latitude")
    rows = previous_values(rows, ["ordem"], ["datahora", "id"], {"last": last}).filter(F.col("linha") == F.col("last.linha"))
    minutes = millis_between(F.col("last.datahora"), F.col("datahora")) / 60000
    metres = haversine("last.longitude", "last.latitude", "longitude", "latitude")
    found = rows.select("id", "linha", F.col("datahora").alias("ended"), metres.alias("metres"), minutes.alias("minutes"))
    return found.filter((F.col("minutes") > 0) & (F.col("minutes") <= LONGEST))


def with_step(rows: DataFrame) -> DataFrame:
    return rows.withColumn("step", F.floor(F.log(F.col("metres") + 20) * STEPS_PER_E))


def train(training: DataFrame) -> DataFrame:
    """Median minutes by line and distance step, by step alone (``linha`` NULL), and of all rides
    (both NULL)."""
    groups = with_step(training).groupingSets([["linha", "step"], ["step"], []], "linha", "step")
    return groups.agg(F.percentile_approx("minutes", 0.5).alias("median"), F.count("*").alias("rides")).filter(
        (F.col("rides") >= LEAST_RIDES) | F.col("step").isNull()
    )


def predict(asked: DataFrame, model: DataFrame) -> DataFrame:
    """The rides with ``predicted`` minutes from their line and distance."""
    of_line = model.filter("linha IS NOT NULL").select("linha", "step", F.col("median").alias("of_line"))
    of_all = model.filter("linha IS NULL AND step IS NOT NULL").select("step", F.col("median").alias("of_all"))
    overall = model.filter("step IS NULL").agg(F.max("median")).first()[0]  # one number
    rows = with_step(asked).join(of_line, ["linha", "step"], "left").join(of_all, "step", "left")
    guess = F.coalesce("of_line", "of_all", F.lit(LONGEST / 2 if overall is None else overall))
    return rows.withColumn("predicted", guess).drop("step", "of_line", "of_all")


def split(found: DataFrame, until: dt.datetime = HOLDOUT_START) -> tuple[DataFrame, DataFrame]:
    """Rides that ended before ``until``, to learn from, and all others."""
    early = F.col("ended") < wall_clock(until)
    return found.filter(early), found.filter(~early)


def errors(predicted: DataFrame, model: DataFrame) -> DataFrame:
    """Mean absolute error in minutes of the model, and of always answering the median."""
    median = model.filter("step IS NULL").select(F.col("median").alias("always"))  # one row
    off = lambda guess: F.avg(F.abs(F.col("minutes") - F.col(guess)))
    return predicted.join(F.broadcast(median)).agg(off("predicted").alias("model_error"), off("always").alias("median_error"), F.count("*").alias("rides"))
