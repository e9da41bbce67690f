"""Feed reports over a folder of tables holding the raw files as ``feed_files``
``(path, content, modified_at)``: the per-file outcome, the quarantine, the day-folder
spill and the lenient Parquet lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.plans import ingest
from fleetlake.schema import DEFAULT_TZ
from fleetlake.session import new_work_path
from fleetlake.sources import tables


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, "feed_files")


def feed_file_report(spark, tables_dir, tz: str = DEFAULT_TZ):
    return ingest.feed_file_report(feed(spark, tables_dir), tz)


def feed_rejects(spark, tables_dir, out: str | None = None, tz: str = DEFAULT_TZ):
    """Write the quarantine table to ``out`` (a fresh work folder by default) and read it back."""
    out = out or new_work_path(spark, "rejects")
    ingest.feed_rejects(feed(spark, tables_dir), tz).write.parquet(out)
    return spark.read.parquet(out)


def feed_folder_spill(spark, tables_dir, tz: str = DEFAULT_TZ):
    return ingest.folder_spill(feed(spark, tables_dir), tz)


def convert_feed_to_lake(spark, tables_dir, out: str | None = None, tz: str = DEFAULT_TZ):
    """Write the lenient lake below ``out`` (a fresh work folder by default) and read it back."""
    out = out or new_work_path(spark, "lake")
    return ingest.convert_feed_to_lake(spark, feed(spark, tables_dir), out, tz)
