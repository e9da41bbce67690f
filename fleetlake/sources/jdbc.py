"""Relational databases over JDBC: export positions in batches, read tables in parallel
and run SQL text on the database.

The database must be reachable from every executor (writers connect from the tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXPORT_COLUMNS = ["id", "ordem", "linha", "velocidade", "datahora", "longitude", "latitude"]


def _double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def doubles_to_text(df: DataFrame) -> DataFrame:
    """Doubles as their shortest exact text ('NaN' and 'Infinity' included), for databases
    whose DOUBLE cannot hold them."""
    return df.withColumns({c: F.col(c).cast("string") for c in _double_columns(df)})


def text_to_doubles(df: DataFrame, columns=("velocidade", "longitude", "latitude")) -> DataFrame:
    """The inverse of ``doubles_to_text`` for the named columns."""
    return df.withColumns({c: F.col(c).try_cast("double") for c in columns if c in df.columns})


def write_database(
    df: DataFrame,
    url: str,
    table: str,
    batch_size: int = 1000,
    writers: int = 2,
    mode: str = "append",
    properties: dict | None = None,
    doubles_as_text: bool = False,
) -> None:
    """Insert ``df`` into ``table`` with ``writers`` concurrent connections, committing
    every ``batch_size`` rows.

    The point is stored as two numbers (longitude, latitude). For databases whose DOUBLE
    cannot hold NaN or infinity, ``doubles_as_text`` stores doubles as their exact text.
    """
    out = df.select(*[c for c in EXPORT_COLUMNS if c in df.columns])
    if doubles_as_text:
        out = doubles_to_text(out)
    (
        out.write.format("jdbc")
        .options(url=url, dbtable=table, batchsize=str(batch_size), numPartitions=str(writers), **(properties or {}))
        .mode(mode)
        .save()
    )


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = "id",
    bounds: tuple[int, int] | None = None,
    partitions: int = 8,
    properties: dict | None = None,
    doubles_as_text: bool = False,
) -> DataFrame:
    """Read a database table, split into ``partitions`` id ranges read in parallel.

    TIMESTAMP columns come back as TIMESTAMP_NTZ (wall-clock times).
    """
    reader = spark.read.format("jdbc").options(url=url, dbtable=table, preferTimestampNTZ="true", **(properties or {}))
    if partition_column and bounds:
        reader = reader.options(
            partitionColumn=partition_column,
            lowerBound=str(bounds[0]),
            upperBound=str(bounds[1] + 1),
            numPartitions=str(partitions),
        )
    df = reader.load()
    df = df.toDF(*[c.lower() for c in df.columns])
    if doubles_as_text:
        df = text_to_doubles(df)
    return df


def read_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """Run ``sql`` on the database and return its result (one task)."""
    return (
        spark.read.format("jdbc")
        .options(url=url, query=sql, preferTimestampNTZ="true", **(properties or {}))
        .load()
    )


def export_positions(
    spark: SparkSession,
    positions: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    doubles_as_text: bool = False,
) -> DataFrame:
    """Copy positions to the database in 1,000-row batches from 2 writers, then read the
    table back (id-range parallel read)."""
    write_database(positions, url, table, properties=properties, doubles_as_text=doubles_as_text)
    lo_hi = positions.agg(F.min("id"), F.max("id")).first()
    bounds = (int(lo_hi[0]), int(lo_hi[1])) if lo_hi[0] is not None else None
    back = read_table(spark, url, table, bounds=bounds, properties=properties, doubles_as_text=doubles_as_text)
    return back.select(*EXPORT_COLUMNS)
