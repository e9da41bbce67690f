"""Reports loaded more than once.

Copies are rows equal on ``ordem, linha, velocidade, datahora, longitude, latitude``;
grouping treats NULL as equal to NULL and NaN as equal to NaN. Copies share ``datahora``
and so ``dia``; grouping on ``dia`` too keeps a day's groups together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.schema import POSITION_COLUMNS, REPORT_KEY


def deduplicate(df: DataFrame, in_order: bool = False) -> DataFrame:
    """Keep the first-loaded (smallest id) row of every set of copies, exactly as stored.

    A row is its group's key and smallest id, which a hash aggregate finds without sorting.
    Grouping turns -0.0 into 0.0, so numbers are taken from the row itself.

    ``in_order`` is for rows that a caller has dealt out by day, line and time and wants in that order:
    the sort that orders them also brings copies together, without another shuffle.
    """
    if in_order:
        order = ["dia", "linha", "datahora"]
        copies = Window.partitionBy(*order, *(c for c in REPORT_KEY if c not in order)).orderBy("id")
        return df.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).select(*POSITION_COLUMNS)
    numbers = ("velocidade", "longitude", "latitude")
    kept = df.groupBy("dia", *REPORT_KEY).agg(
        F.min("id").alias("id"), *(F.min_by(c, "id").alias(f"stored_{c}") for c in numbers)
    )
    return kept.withColumns({c: F.coalesce(f"stored_{c}", c) for c in numbers}).select(*POSITION_COLUMNS)


def duplicate_reports(df: DataFrame) -> DataFrame:
    """One row per set of two or more copies: its smallest id, size and report."""
    groups = df.groupBy("dia", *REPORT_KEY).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "first_id", "copies", "ordem", "linha", "datahora"
    )


def days_with_copies(df: DataFrame) -> DataFrame:
    """The days holding at least one set of copies, with the size of the largest set (``most``)."""
    sets = df.groupBy("dia", *REPORT_KEY).agg(F.count("*").alias("n")).filter(F.col("n") >= 2)
    return sets.groupBy("dia").agg(F.max("n").alias("most"))


def count_by_store(stores: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct report of several tables: ``dia``, the report's values, and for each
    ``name -> table`` a column ``name`` with the number of times that table holds it."""
    numbers = ("velocidade", "longitude", "latitude")
    rows = None
    for name in stores:
        held = [F.lit(int(name == other)).cast("bigint").alias(other) for other in stores]
        one = stores[name].select(F.to_date("datahora").alias("dia"), *REPORT_KEY, *held)
        rows = one if rows is None else rows.unionByName(one)
    first = next(iter(stores))
    counts = rows.groupBy("dia", *REPORT_KEY).agg(
        *(F.sum(name).alias(name) for name in stores), *(F.max_by(c, first).alias(f"stored_{c}") for c in numbers)
    )
    # Grouping turns -0.0 into 0.0, so numbers are taken from a row itself.
    return counts.withColumns({c: F.coalesce(f"stored_{c}", c) for c in numbers}).select("dia", *REPORT_KEY, *stores)
