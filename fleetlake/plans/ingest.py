"""Loading the raw feed: strict loads into the positions table, the lenient Parquet lake,
the per-file report and the quarantine of rejected records.

The strict rules (``fleetlake.functions.feedfields.strict_record``) accept a record only
when every field parses; a rejected record is quarantined and never stops the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import feedfields
from fleetlake.schema import DEFAULT_TZ, FEED_KEYS, LAKE_COLUMNS, POSITION_COLUMNS
from fleetlake.session import with_once
from fleetlake.sources import feed as feed_src
from fleetlake.sources import tables


def classify_records(feed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every element of every ``.json`` file with its strict typed columns and ``reason``.

    Files without elements keep one row with NULL ``pos`` so they can be reported.
    """
    elements = with_once(feed_src.feed_elements(feed), "values", feedfields.strict_values("element"))
    typed = feedfields.strict_record("values", tz)
    return elements.select(
        "path",
        "modified_at",
        "outcome",
        "pos",
        F.when(typed["reason"].isNotNull(), F.col("json")).alias("record"),
        *[c.alias(name) for name, c in typed.items()],
    ).withColumn("dia", F.to_date("datahora"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("pos").isNotNull() & F.col("reason").isNull())


def accepted_records(feed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted records: path, pos, modified_at and the typed positions columns (no id)."""
    return accepted(classify_records(feed, tz)).select(
        "path", "pos", "modified_at", *[c for c in POSITION_COLUMNS if c != "id"]
    )


def rejected_records(classified: DataFrame) -> DataFrame:
    """Quarantine rows: path, pos, the record as JSON text and the first failing field."""
    return classified.filter(F.col("pos").isNotNull() & F.col("reason").isNotNull()).select(
        "path", "pos", "record", "reason"
    )


def file_report(classified: DataFrame) -> DataFrame:
    """Per ``.json`` file: outcome and accepted / rejected element counts.

    A partial aggregate per task keeps the shuffle to about one row per file.
    """
    is_element = F.col("pos").isNotNull()
    return classified.groupBy("path").agg(
        F.first("outcome").alias("outcome"),
        F.count_if(is_element & F.col("reason").isNull()).alias("accepted"),
        F.count_if(is_element & F.col("reason").isNotNull()).alias("rejected"),
    )


def feed_file_report(feed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return file_report(classify_records(feed, tz))


def feed_rejects(feed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return rejected_records(classify_records(feed, tz))


_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its task below bit 33


def with_new_ids(df: DataFrame, above: int) -> tuple[DataFrame, int]:
    """The rows with the ids ``above + 1, above + 2, ...`` (dense, like a sequence), and the last id.

    No task sees all rows (as a global ``row_number`` would): one small job counts the
    rows of each task, their running total gives each task its first id, and a row adds
    its index inside the task. ``df`` must come out the same when computed twice (a
    Parquet scan, or a persisted frame), which the loaders ensure.
    """
    tagged = df.withColumn("_task", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    counts = tagged.groupBy("_task").agg(F.count("*").alias("_n"))
    # one row per task of the input: small even for a very large load
    per_task = sorted((r._task, r._n) for r in counts.collect())
    offsets, total = [], 0
    for task, n in per_task:
        offsets.append((task, total))
        total += n
    spark = df.sparkSession
    first = spark.createDataFrame(offsets or [(0, 0)], "_task int, _offset long")
    local = F.col("_mono") - F.shiftleft(F.col("_task").cast("bigint"), _LOCAL_BITS)
    ids = F.lit(above + 1) + F.col("_offset") + local
    # one row per task of the input
    return tagged.join(F.broadcast(first), "_task").withColumn("id", ids).drop("_task", "_mono", "_offset"), above + total


@dataclass
class LoadResult:
    """Where a load wrote and the id range it used (rows with ``id > base_id`` are new)."""

    table: str
    base_id: int
    rejects: str | None
    report: str | None

    def appended(self, spark: SparkSession) -> DataFrame:
        return tables.read_positions(spark, self.table).filter(F.col("id") > self.base_id)


def load_feed(
    spark: SparkSession,
    feed: DataFrame,
    table: str,
    rejects: str | None = None,
    report: str | None = None,
    tz: str = DEFAULT_TZ,
) -> LoadResult:
    """Append the feed's accepted records to the positions table at ``table``.

    Rejected records are appended to the quarantine table ``rejects`` and each file's
    outcome to ``report`` (both Parquet, optional). The feed is parsed once and kept
    (memory, then disk) for the three writes; a lost executor's share is re-parsed.
    Rerunning a load appends the rows again: use the streaming loader for exactly-once.
    """
    base = tables.table_max_id(spark, table)
    classified = classify_records(feed, tz).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows, last = with_new_ids(accepted(classified), base)
        tables.reserve_ids(spark, table, last)
        tables.append_positions(rows, table)
        if rejects:
            rejected_records(classified).write.mode("append").parquet(rejects)
        if report:
            file_report(classified).write.mode("append").parquet(report)
    finally:
        classified.unpersist()
    return LoadResult(table, base, rejects, report)


def day_folder(feed: DataFrame, day: str) -> DataFrame:
    """The files of one day folder, nested folders below it included."""
    return feed.filter(F.col("path").startswith(f"{day}/"))


def load_feed_day(
    spark: SparkSession,
    feed: DataFrame,
    day: str,
    table: str,
    rejects: str | None = None,
    report: str | None = None,
    tz: str = DEFAULT_TZ,
) -> LoadResult:
    """``load_feed`` for the files of folder ``day`` only.

    The folder chooses the files; records are not filtered on their time, so a record of
    a neighbouring day in this folder lands in that day's partition.
    """
    return load_feed(spark, day_folder(feed, day), table, rejects, report, tz)


def raw_keys(feed: DataFrame) -> list[str]:
    """Every key of the feed's records: the usual ones first, then others by name."""
    keys = feed_src.feed_elements(feed).select(F.explode(F.json_object_keys("json")).alias("key")).distinct()
    return list(dict.fromkeys([*FEED_KEYS, "note", *sorted(r.key for r in keys.collect())]))  # as many as the lake has columns


def lake_records(feed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Feed records under the lenient rules, every raw key kept as a text column.

    ``source_file`` is the feed path and ``dia`` the date of the computed ``datahora``. Column names
    do not tell case apart: a key whose name is taken gets underscores added until it is free.
    """
    keys = raw_keys(feed)
    elements = feed_src.feed_elements(feed).filter(F.col("pos").isNotNull())
    elements = with_once(elements, "values", feedfields.lenient_values("element", "json", keys))
    values, keep = feedfields.lenient_record("values", tz, keys)
    named = {name: values.pop(name) for name in LAKE_COLUMNS if name in values and name not in ("source_file", "dia")}
    taken = {name.lower() for name in LAKE_COLUMNS}
    for key, value in values.items():
        while key.lower() in taken:
            key += "_"
        taken.add(key.lower())
        named[key] = value
    rows = elements.filter(keep).select(F.col("path").alias("source_file"), *[c.alias(k) for k, c in named.items()])
    return rows.withColumn("dia", F.to_date("datahora"))


def convert_feed_to_lake(
    spark: SparkSession,
    feed: DataFrame,
    out: str,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Write the lenient lake as Parquet partitioned by ``dia`` and return it as read back.

    Files with the same name in different folders keep all their rows, since
    ``source_file`` holds the whole relative path.
    """
    rows = lake_records(feed, tz)
    rows.sortWithinPartitions("dia").write.mode("append").partitionBy("dia").parquet(out)
    return spark.read.parquet(out)


def folder_spill(feed: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted records per (day folder, day of their time): how far a folder spills."""
    return (
        accepted_records(feed, tz)
        .groupBy(feed_src.feed_folder().alias("folder"), "dia")
        .agg(F.count("*").alias("records"))
    )
