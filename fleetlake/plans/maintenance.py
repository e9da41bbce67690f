"""Maintenance of positions tables: day partitions, backfill, purges and rewrites.

Tables that are rewritten are catalog tables whose partitions the catalog tracks
(``sources.tables.register_positions_table``). A rewrite stages the new rows of the days it
changes and then overwrites just those partitions in the table's own folder, so the folder
and the catalog table always hold the same rows and later loads show in both. Each job returns a small report whose rows are computed before anything is
written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.time import calendar, day_bounds
from fleetlake.operators import dedupe
from fleetlake.operators.filters import allowed_line
from fleetlake.plans.ingest import with_new_ids
from fleetlake.schema import ALLOWED_LINES, PERIOD_END, PERIOD_START, POSITION_COLUMNS
from fleetlake.session import materialize
from fleetlake.sources import tables

PARTITION_REPORT = T.StructType(
    [
        T.StructField("dia", T.DateType()),
        T.StructField("lower_bound", T.TimestampNTZType()),
        T.StructField("upper_bound", T.TimestampNTZType()),
    ]
)


def _partition_report(spark: SparkSession, days: list[dt.date]) -> DataFrame:
    rows = [(d, dt.datetime.combine(d, dt.time()), dt.datetime.combine(d + dt.timedelta(days=1), dt.time())) for d in days]
    return spark.createDataFrame(rows, PARTITION_REPORT)


def _days(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def add_day_partitions(spark: SparkSession, table: str, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END) -> DataFrame:
    """Register one partition per day from ``start`` to ``end`` (both included).

    ``ADD IF NOT EXISTS`` leaves existing days unchanged, so a rerun changes nothing.
    Reports ``(dia, lower_bound, upper_bound)``: a day holds ``lower <= datahora < upper``.
    """
    days = _days(start, end)
    if days:
        specs = " ".join(f"PARTITION (dia='{d.isoformat()}')" for d in days)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
    return _partition_report(spark, days)


def data_extent(source: DataFrame) -> tuple[dt.date, dt.date] | None:
    """Dates of the first and last report, or None for an empty table."""
    row = source.agg(F.min("datahora").alias("lo"), F.max("datahora").alias("hi")).first()
    if row.lo is None:
        return None
    return row.lo.date(), row.hi.date()


def add_partitions_for_data(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Add day partitions to ``table`` for every day from the source's first to last report."""
    extent = data_extent(source)
    if extent is None:
        return _partition_report(spark, [])
    return add_day_partitions(spark, table, *extent)


BACKFILL_REPORT = T.StructType(
    [
        T.StructField("dia", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("existing_rows", T.LongType()),
        T.StructField("copied_rows", T.LongType()),
    ]
)


def backfill_days(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Copy each day of ``source`` into the positions table at ``target_path`` unless the
    target already has any row that day.

    Days run from the source's first to last report. A day with rows in the target is
    'SKIPPED' even if only partly there; any other day is 'OK' and all its rows are appended
    with new ids above the target's largest. The report describes the target before the
    copy. All days are first copied in one append; if that job fails (a failed write job
    leaves no rows visible), each day is copied on its own, so a day whose copy fails is
    reported 'FAILED' with nothing copied while the other days go on. A rerun copies it,
    since the days already copied are then skipped.
    """
    extent = data_extent(source)
    if extent is None:
        return spark.createDataFrame([], BACKFILL_REPORT)
    first, last = extent
    days = calendar(spark, first, last)
    target = tables.read_positions(spark, target_path) if tables.path_exists(spark, target_path) else None
    src_counts = (
        source.filter(F.col("dia").between(F.lit(first), F.lit(last)))
        .groupBy("dia")
        .agg(F.count("*").alias("source_rows"))
    )
    # per-day counts of a date range: at most one row per calendar day, safe to broadcast
    report = days.join(F.broadcast(src_counts), "dia", "left")
    if target is not None:
        existing = (
            target.filter(F.col("dia").between(F.lit(first), F.lit(last)))
            .groupBy("dia")
            .agg(F.count("*").alias("existing_rows"))
        )
        report = report.join(F.broadcast(existing), "dia", "left")
    else:
        report = report.withColumn("existing_rows", F.lit(None).cast("bigint"))
    existing_rows = F.coalesce("existing_rows", F.lit(0)).cast("bigint")
    skipped = existing_rows > 0
    report = report.select(
        "dia",
        F.when(skipped, F.lit("SKIPPED")).otherwise(F.lit("OK")).alias("status"),
        existing_rows.alias("existing_rows"),
        F.when(skipped, F.lit(0)).otherwise(F.coalesce("source_rows", F.lit(0))).cast("bigint").alias("copied_rows"),
    ).orderBy("dia")
    # one row per calendar day: small, and fixed before the copy changes the target
    rows = [r.asDict() for r in report.collect()]
    todo = [r for r in rows if r["status"] == "OK" and r["copied_rows"] > 0]

    def copy(days) -> None:
        base = tables.table_max_id(spark, target_path)
        part = source.filter(F.col("dia").isin(days))
        rows, last = with_new_ids(part.drop("id"), base)
        tables.reserve_ids(spark, target_path, last)
        tables.append_positions(rows, target_path)

    if todo:
        try:
            copy([r["dia"] for r in todo])
        except Exception:
            for r in todo:
                try:
                    copy([r["dia"]])
                except Exception:
                    r["status"], r["copied_rows"] = "FAILED", 0
    return spark.createDataFrame([tuple(r[f.name] for f in BACKFILL_REPORT.fields) for r in rows], BACKFILL_REPORT)


def _rewrite_days(
    spark: SparkSession,
    table: str,
    rows: DataFrame,
    days: list[dt.date],
    name: str,
    drop_empty: bool = True,
    without_copies: bool = False,
) -> None:
    """Replace the partitions ``days`` of ``table`` by ``rows``, in the table's own folder.

    The new rows are staged first, so nothing is read and overwritten at once. Each day is
    written ordered by line and time; ``without_copies`` leaves out reloaded copies on the way,
    which lie side by side then. Days left without rows are emptied and dropped from the table
    with ``drop_empty``.
    """
    if not days:
        return
    staged = materialize(rows.select(*POSITION_COLUMNS), name)
    ranges = staged.repartitionByRange("dia", "linha", "datahora")
    ordered = (dedupe.deduplicate(ranges, in_order=True) if without_copies else ranges).sortWithinPartitions("dia", "linha", "datahora")
    folder = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first().data_type
    # dynamic: only the days in `rows` are overwritten
    ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dia").parquet(folder)
    if drop_empty:
        written = {r.dia for r in staged.select("dia").distinct().collect()}  # one row per day
        for d in set(days) - written:
            spec = f"PARTITION (dia='{d.isoformat()}')"
            nothing = ", ".join("NULL" for c in POSITION_COLUMNS if c != "dia")
            spark.sql(f"INSERT OVERWRITE TABLE {table} {spec} SELECT {nothing} WHERE false")
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {spec}")
    spark.catalog.refreshTable(table)


PURGE_REPORT = T.StructType([T.StructField("dia", T.DateType()), T.StructField("removed", T.LongType())])


def complete_target(spark: SparkSession, source: DataFrame, target_path: str) -> DataFrame:
    """Append to the positions table at ``target_path`` every report that ``source`` holds more
    often, as many times as it is missing there, with new ids. Rows only the target has stay.

    Reports are compared by all their values but the id. Reports per day: ``source_rows`` and
    ``target_rows`` before the copy, ``copied_rows`` and ``extra_rows``. A rerun copies nothing,
    and after a copy that was cut short it copies what is still missing.
    """
    target = tables.read_positions(spark, target_path) if tables.path_exists(spark, target_path) else source.limit(0)
    counts = dedupe.count_by_store({"in_source": source, "in_target": target})
    # written before the target changes: the report and the missing rows are read from it
    counts = materialize(counts.withColumn("missing", F.col("in_source") - F.col("in_target")), "differences")
    report = counts.groupBy("dia").agg(
        F.sum("in_source").alias("source_rows"),
        F.sum("in_target").alias("target_rows"),
        F.sum(F.greatest("missing", F.lit(0))).alias("copied_rows"),
        F.sum(F.greatest(-F.col("missing"), F.lit(0))).alias("extra_rows"),
    )
    copies = counts.filter(F.col("missing") > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), "missing")))
    rows, last = with_new_ids(copies, tables.table_max_id(spark, target_path))
    tables.reserve_ids(spark, target_path, last)
    tables.append_positions(rows, target_path)
    return report


def purge_lines(
    spark: SparkSession,
    table: str,
    lines=ALLOWED_LINES,
    start: dt.date = PERIOD_START,
    end: dt.date = PERIOD_END,
) -> DataFrame:
    """Delete rows of lines outside ``lines`` with ``start <= dia <= end``.

    NULL lines and rows outside the range stay. Only days that lose rows are rewritten;
    a day left empty is dropped. Reports ``(dia, removed)`` for every day of the range;
    a rerun removes nothing.
    """
    lo, _ = day_bounds(F.lit(start))
    _, hi = day_bounds(F.lit(end))
    rows = spark.table(table).filter(F.col("dia").between(F.lit(start), F.lit(end)))
    in_range = (F.col("datahora") >= lo) & (F.col("datahora") < hi)
    doomed = in_range & F.col("linha").isNotNull() & ~allowed_line(lines)
    counts = rows.groupBy("dia").agg(F.count_if(doomed).alias("removed"))
    report = (
        calendar(spark, start, end)
        .join(F.broadcast(counts), "dia", "left")  # one row per day of the range
        .select("dia", F.coalesce("removed", F.lit(0)).cast("bigint").alias("removed"))
        .orderBy("dia")
        .collect()
    )
    days = [r.dia for r in report if r.removed > 0]
    if days:
        survivors = spark.table(table).filter(F.col("dia").isin(days)).filter(~F.coalesce(doomed, F.lit(False)))
        _rewrite_days(spark, table, survivors, days, "purge")
    return spark.createDataFrame(report, PURGE_REPORT)


def table_days(spark: SparkSession, table: str) -> list[dt.date]:
    """The days the catalog lists as partitions of ``table`` (metadata only)."""
    names = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted(dt.date.fromisoformat(n.split("=", 1)[1]) for n in names)


def cluster_table(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite every day ordered by line then time, so Parquet statistics let readers of
    one line or time span skip row groups. Rows do not change.

    The range partitioning splits a large day over many tasks, each writing one sorted
    run of it.
    """
    _rewrite_days(spark, table, spark.table(table), table_days(spark, table), "cluster", drop_empty=False)
    return spark.table(table)


# All copies of a report are sorted in one task. Larger sets are first reduced where they are read.
MANY_COPIES = 10_000


def deduplicate_table(spark: SparkSession, table: str) -> DataFrame:
    """Remove reloaded copies, keeping the smallest id of each set; only days that held
    copies are rewritten. Returns the table afterwards; a rerun changes nothing."""
    found = dedupe.days_with_copies(spark.table(table)).collect()
    if days := [r.dia for r in found]:
        day_rows = spark.table(table).filter(F.col("dia").isin(days))
        if max(r.most for r in found) > MANY_COPIES:
            day_rows = dedupe.deduplicate(day_rows)
        # a day with copies keeps at least one row
        _rewrite_days(spark, table, day_rows, days, "dedupe", drop_empty=False, without_copies=True)
    return spark.table(table)
