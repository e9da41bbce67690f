"""The positions table: reading, appending and catalog registration.

A positions table is a Parquet dataset partitioned by ``dia`` (the date of ``datahora``).
Readers that filter on ``dia`` touch only the partitions they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.schema import POSITION_COLUMNS, POSITIONS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of tables stored as ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """Positions rows from a Parquet file or a ``dia``-partitioned Parquet folder."""
    return spark.read.schema(POSITIONS_SCHEMA).parquet(path)


def append_positions(df: DataFrame, path: str) -> None:
    """Append rows to a positions table, one folder per ``dia``.

    Rows are only sorted by ``dia`` inside their task (no shuffle), so each task writes
    one file per day it holds.
    """
    (
        df.select(*POSITION_COLUMNS)
        .sortWithinPartitions("dia")
        .write.mode("append")
        .partitionBy("dia")
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def partition_days(spark: SparkSession, path: str) -> list:
    """The ``dia=`` folders directly below ``path`` (a listing, no data read)."""
    import datetime as dt

    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("dia="):
            days.append(dt.date.fromisoformat(name[4:]))
    return sorted(days)


def max_id(df: DataFrame) -> int:
    """Largest ``id`` of a table, 0 for an empty one (a one-row aggregate)."""
    value = df.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0


# Folder inside a positions table recording the largest id each load wrote. Parquet
# readers skip names starting with '_', so the table's rows are unaffected.
ID_LEDGER = "_id_ledger"


def table_max_id(spark: SparkSession, path: str) -> int:
    """Largest id in the positions table at ``path`` (0 if it does not exist).

    Loads through this library record their largest id in the table's id ledger, so the
    answer is a read of a few tiny files; a table without a ledger is scanned once (the
    ``id`` column only).
    """
    if not path_exists(spark, path):
        return 0
    ledger = f"{path.rstrip('/')}/{ID_LEDGER}"
    if path_exists(spark, ledger):
        value = spark.read.parquet(ledger).agg(F.max("last_id")).first()[0]
        if value is not None:
            return int(value)
    return max_id(read_positions(spark, path))


def reserve_ids(spark: SparkSession, path: str, last: int) -> None:
    """Record, before rows are appended, that ids up to ``last`` are taken. Another load that
    starts meanwhile goes on above them, and no data file is read to find them."""
    spark.createDataFrame([(int(last),)], "last_id long").write.mode("append").parquet(f"{path.rstrip('/')}/{ID_LEDGER}")


def register_positions_table(spark: SparkSession, name: str, path: str) -> str:
    """Register the positions folder at ``path`` as catalog table ``name``.

    Partitions are tracked by the catalog, so ``ALTER TABLE ... ADD/DROP PARTITION``
    applies; existing ``dia=`` folders are recovered.
    """
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ("
        "id BIGINT, ordem STRING, linha STRING, velocidade DOUBLE, datahora TIMESTAMP_NTZ, "
        "longitude DOUBLE, latitude DOUBLE, dia DATE) "
        f"USING parquet PARTITIONED BY (dia) LOCATION '{path}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    return name
