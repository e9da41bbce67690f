"""The Parquet lake: feed records converted leniently, one source file per snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lake(spark: SparkSession, path: str, time_columns: tuple[str, ...] = ("datahora",)) -> DataFrame:
    """All lake rows; files written at different times may differ in columns.

    Files written by pandas store nanosecond timestamps, which Parquet readers in Spark
    only accept as raw numbers (``spark.sql.legacy.parquet.nanosAsLong``, set here); such
    time columns are turned back into wall-clock TIMESTAMP_NTZ at microsecond precision.
    A lake without its own ``source_file`` column gets the name of each row's file.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.option("mergeSchema", True).parquet(path)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    for c in time_columns:
        if c in df.columns and isinstance(df.schema[c].dataType, T.LongType):
            df = df.withColumn(c, F.timestamp_add("MICROSECOND", F.expr(f"`{c}` div 1000"), epoch))
    if "source_file" not in df.columns:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def select_files(lake: DataFrame, name_part: str) -> DataFrame:
    """Rows of the files whose name contains ``name_part`` (for example a date text).

    Selection is by file name only: a row of another date inside such a file comes back.
    """
    return lake.filter(F.col("source_file").contains(name_part))


def read_lake_day(spark: SparkSession, path: str, date_text: str) -> DataFrame:
    return select_files(read_lake(spark, path), date_text)


def union_selections(selections: list[DataFrame]) -> DataFrame:
    """Bag union by column name; a column one selection lacks is NULL in its rows."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), selections)
