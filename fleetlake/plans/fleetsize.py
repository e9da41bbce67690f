"""Distinct vehicles over any range of days, from one small summary per line and day.

A summary is a HyperLogLog sketch of the vehicles seen. Sketches of several days merge without
counting a vehicle twice, so the reports are read once, when their day is summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.sources import tables

PRECISION = 12  # 4096 counters: a standard error of 1.6 %

SUMMARIES = T.StructType([
    T.StructField("linha", T.StringType()),
    T.StructField("vehicles", T.BinaryType()),
    T.StructField("day_rows", T.LongType()),
    T.StructField("day_last_id", T.LongType()),
    T.StructField("dia", T.DateType()),
])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def update_vehicle_summaries(df: DataFrame, path: str) -> list:
    """Summarise the days of a positions table that are new or have got new rows since the last run,
    late reports included; returns those days. A changed day's summaries are replaced as a whole, so
    a run that was cut short can be repeated."""
    spark = df.sparkSession
    days = df.groupBy("dia").agg(F.count("*").alias("day_rows"), F.max("id").alias("day_last_id"))
    todo = days
    if tables.path_exists(spark, path):
        todo = days.join(read_summaries(spark, path).select(*days.columns).distinct(), days.columns, "left_anti")
    changed = {r.dia: r for r in todo.collect()}  # at most one row per calendar day
    if changed:
        rows = df.filter(F.col("dia").isin(list(changed)))
        summaries = rows.groupBy("dia", "linha").agg(F.hll_sketch_agg("ordem", PRECISION).alias("vehicles"))
        stamped = summaries.join(F.broadcast(spark.createDataFrame(list(changed.values()), days.schema)), "dia")
        stamped.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dia").parquet(path)
    return sorted(changed)


def vehicles_by_line(summaries: DataFrame, days: int = 7) -> DataFrame:
    """``linha, dia, vehicles``: about how many vehicles served each line in the ``days`` up to each
    day on which it has reports."""
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ago")
    spread = summaries.select("linha", "vehicles", "dia", reach).withColumn("dia", F.date_add("dia", F.col("ago")))
    weeks = spread.groupBy("linha", "dia").agg(F.hll_union_agg("vehicles").alias("seen"), F.min("ago").alias("ago"))
    return weeks.filter(F.col("ago") == 0).select("linha", "dia", F.hll_sketch_estimate("seen").alias("vehicles"))
