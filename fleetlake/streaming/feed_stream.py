"""Structured Streaming over the feed: files are picked up as they land, each once.

The stream source is a landing folder of Parquet arrival files holding feed files as rows
``(path, content, modified_at)``; Spark's file source takes them in order of arrival and
records every file it has read in the query's checkpoint, so a restarted query continues
where it stopped. Sinks are written so that re-running a micro-batch changes nothing:

* positions -- ``foreachBatch`` appends with fresh ids; a small id ledger in the
  checkpoint folder holds the id range of each batch, and a batch with rows of its range
  already in the table is not written again;
* running aggregates -- the state store keeps the totals; each batch's changed rows go to
  ``<table>/batch_id=N`` (overwritten on a re-run) and readers take each key's last batch;
* alerts -- Spark's file sink, whose own log makes each batch visible once.

Nothing is dropped for lateness: late files and old records update their own hour or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetlake.functions.time import clock_hour
from fleetlake.operators import trajectory
from fleetlake.operators.filters import speed_outlier
from fleetlake.plans import ingest
from fleetlake.schema import DEFAULT_TZ
from fleetlake.session import materialize
from fleetlake.sources import tables

FEED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)


def feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 16) -> DataFrame:
    """Stream the feed files in the landing folder, ``files_per_batch`` arrival files at a time."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _run(writer, checkpoint: str, until_done: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if until_done:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_done:
        query.awaitTermination()
    return query


class _PositionsSink:
    """``foreachBatch`` body appending accepted records to a positions table.

    Before a batch is written, its id range is reserved in the table and noted in the ledger.
    A batch that runs again looks for rows in its own range only, so what other jobs appended
    meanwhile neither hides it nor is taken for it.
    """

    def __init__(self, table: str, ledger: str, rejects: str | None, tz: str):
        self.table, self.ledger, self.rejects, self.tz = table, ledger, rejects, tz

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        noted = f"{self.ledger}/batch_id={batch_id}"
        ids = spark.read.parquet(noted).first() if tables.path_exists(spark, f"{noted}/_SUCCESS") else None
        classified = ingest.classify_records(batch, self.tz).persist()
        try:
            if self.rejects:
                rej = ingest.rejected_records(classified)
                rej.write.mode("overwrite").parquet(f"{self.rejects}/batch_id={batch_id}")
            base = ids.base_id if ids else tables.table_max_id(spark, self.table)
            rows, last = ingest.with_new_ids(ingest.accepted(classified), base)
            if not ids:
                tables.reserve_ids(spark, self.table, last)
                spark.createDataFrame([(int(base), int(last))], "base_id long, last_id long").write.mode("overwrite").parquet(noted)
            elif not tables.read_positions(spark, self.table).filter(F.col("id").between(base + 1, ids.last_id)).isEmpty():
                return
            tables.append_positions(rows, self.table)
        finally:
            classified.unpersist()


def load_new_files(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    rejects: str | None = None,
    tz: str = DEFAULT_TZ,
    until_done: bool = True,
) -> StreamingQuery:
    """Append the accepted records of newly landed files to the positions table.

    Ids are distinct across batches and above every id present before the first batch.
    With ``until_done`` the query processes what has landed and stops (a scheduled job);
    otherwise it keeps running.
    """
    sink = _PositionsSink(table, f"{checkpoint}/id_ledger", rejects, tz)
    return _run(stream.writeStream.foreachBatch(sink), f"{checkpoint}/source", until_done)


class _UpdateLog:
    """``foreachBatch`` body writing a batch's changed aggregate rows to their own folder."""

    def __init__(self, table: str):
        self.table = table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")


SNAPSHOTS = "_snapshot"


def _latest_snapshot(spark: SparkSession, table: str) -> int | None:
    """The batch id the newest snapshot of an update log covers, if any (a listing)."""
    path = f"{table}/{SNAPSHOTS}"
    if not tables.path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(hpath)
        if st.getPath().getName().startswith("upto=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return max(done) if done else None


def current_rows(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """The latest row of every key in an update-log table.

    Reads the newest snapshot (see ``compact_update_log``) and only the batches after it.
    """
    upto = _latest_snapshot(spark, table)
    log = spark.read.parquet(table)
    if upto is not None:
        snap = spark.read.parquet(f"{table}/{SNAPSHOTS}/upto={upto}").withColumn("batch_id", F.lit(upto))
        log = log.filter(F.col("batch_id") > upto).unionByName(snap.select(*log.columns))
    return latest_rows(log, keys)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of its last batch."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def compact_update_log(spark: SparkSession, table: str, keys: list[str]) -> int | None:
    """Write the current rows of an update log as a snapshot covering its batches so far.

    Later reads start from the snapshot and skip the batch folders it covers (they stay in
    place; nothing is deleted). Safe to run while the stream writes: a batch newer than the
    snapshot is still read from its own folder. Returns the batch id covered.
    """
    log = spark.read.parquet(table)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None or upto == _latest_snapshot(spark, table):
        return upto
    # only what the batches up to ``upto`` say: drop batches that landed meanwhile
    covered = spark.read.parquet(table).filter(F.col("batch_id") <= upto)
    values = [c for c in covered.columns if c not in (*keys, "batch_id")]
    base = _latest_snapshot(spark, table)
    if base is not None:
        snap = spark.read.parquet(f"{table}/{SNAPSHOTS}/upto={base}").withColumn("batch_id", F.lit(base))
        covered = covered.filter(F.col("batch_id") > base).unionByName(snap.select(*covered.columns))
    latest = covered.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("r"))
    latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values]).write.mode("overwrite").parquet(
        f"{table}/{SNAPSHOTS}/upto={upto}"
    )
    return upto


def accepted_stream(stream: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return ingest.accepted(ingest.classify_records(stream, tz))


def line_hour_counts(
    stream: DataFrame, table: str, checkpoint: str, tz: str = DEFAULT_TZ, until_done: bool = True
) -> StreamingQuery:
    """Keep running counts of accepted reports per (line, clock hour) in ``table``."""
    counts = (
        accepted_stream(stream, tz)
        .groupBy("linha", clock_hour(F.col("datahora")).alias("window_start"))
        .agg(F.count("*").alias("reports"))
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(_UpdateLog(table))
    return _run(writer, checkpoint, until_done)


def read_line_hour_counts(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["linha", "window_start"])


LATEST_COLUMNS = ["linha", "velocidade", "datahora", "longitude", "latitude"]


def latest_positions(
    stream: DataFrame, table: str, checkpoint: str, tz: str = DEFAULT_TZ, until_done: bool = True
) -> StreamingQuery:
    """Upsert each vehicle's latest accepted report: greatest time, then the later file in
    (modified_at, path) order, then the later array position. A late, older record never
    replaces a newer one."""
    rows = accepted_stream(stream, tz).filter(F.col("ordem").isNotNull())
    best = rows.groupBy("ordem").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), F.struct("datahora", "modified_at", "path", "pos")).alias("r")
    )
    flat = best.select("ordem", *[F.col(f"r.{c}").alias(c) for c in LATEST_COLUMNS])
    writer = flat.writeStream.outputMode("update").foreachBatch(_UpdateLog(table))
    return _run(writer, checkpoint, until_done)


def read_latest_positions(spark: SparkSession, table: str) -> DataFrame:
    return current_rows(spark, table, ["ordem"]).select("ordem", *LATEST_COLUMNS)


class _TripsSink:
    """``foreachBatch`` body keeping a table of trips up to date.

    New reports may lengthen a trip, begin one before it, or join several. Only the trips within
    ``minutes`` of a new report are read again, from the stored reports, and cut anew. What a batch
    changes goes to its own folder, with trips that are gone marked; it reads only earlier batches,
    so a batch that runs again writes the same."""

    def __init__(self, table: str, tz: str, minutes: float):
        self.table, self.tz, self.minutes = table, tz, minutes

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reports, trips = f"{self.table}/reports", f"{self.table}/trips"
        rows = ingest.accepted(ingest.classify_records(batch, self.tz)).filter(F.col("ordem").isNotNull())
        rows = rows.select("ordem", "datahora", "longitude", "latitude", "dia", F.struct("modified_at", "path", "pos").alias("id"))
        rows.write.mode("overwrite").partitionBy("dia").parquet(f"{reports}/batch_id={batch_id}")
        new = spark.read.schema(rows.schema).parquet(f"{reports}/batch_id={batch_id}")
        if batch_id == 0:
            current = trajectory.trip_segments(new, self.minutes).withColumn("gone", F.lit(False))
        else:
            current = self.changed(spark, new, batch_id)
        current.write.mode("overwrite").parquet(f"{trips}/batch_id={batch_id}")

    def changed(self, spark: SparkSession, new: DataFrame, batch_id: int) -> DataFrame:
        reach = F.make_dt_interval(mins=F.lit(int(self.minutes)))
        added = trajectory.trip_segments(new, self.minutes).select(
            "ordem", (F.col("trip_start") - reach).alias("first"), (F.col("trip_end") + reach).alias("last")
        )
        known = read_trips(spark, self.table, before=batch_id)
        near = (F.col("trip_end") >= F.col("first")) & (F.col("trip_start") <= F.col("last"))
        touched = known.join(added, "ordem").filter(near).select("ordem", "trip_start", "trip_end").distinct()
        touched = materialize(touched, "touched-trips")
        days = touched.select(F.explode(F.sequence(F.to_date("trip_start"), F.to_date("trip_end"))).alias("dia")).distinct()
        days = [r.dia for r in days.collect()]  # calendar days, so that only their folders are read
        stored = spark.read.parquet(f"{self.table}/reports").filter((F.col("batch_id") < batch_id) & F.col("dia").isin(days))
        again = stored.join(touched, "ordem").filter(F.col("datahora").between(F.col("trip_start"), F.col("trip_end")))
        cut = trajectory.trip_segments(again.select(*new.columns).unionByName(new), self.minutes)
        cut = materialize(cut, "trips").withColumn("gone", F.lit(False))
        gone = touched.join(cut, ["ordem", "trip_start"], "left_anti").select("ordem", "trip_start", "trip_end")
        return cut.unionByName(gone.withColumn("gone", F.lit(True)), allowMissingColumns=True)


def vehicle_trips(
    stream: DataFrame, table: str, checkpoint: str, minutes: float = 30.0, tz: str = DEFAULT_TZ, until_done: bool = True
) -> StreamingQuery:
    """Keep every vehicle's trips (runs of reports without a silence over ``minutes``) up to date
    below ``table``. A late report counts where its time puts it."""
    return _run(stream.writeStream.foreachBatch(_TripsSink(table, tz, minutes)), checkpoint, until_done)


def read_trips(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The trips as they are now, or as they were before a batch."""
    log = spark.read.parquet(f"{table}/trips")
    if before is not None:
        log = log.filter(F.col("batch_id") < before)
    return latest_rows(log, ["ordem", "trip_start"]).filter(~F.col("gone")).drop("gone")


def speed_alerts(
    stream: DataFrame, table: str, checkpoint: str, tz: str = DEFAULT_TZ, until_done: bool = True
) -> StreamingQuery:
    """Append one alert per accepted record with speed below 0 or above 120."""
    alerts = accepted_stream(stream, tz).filter(speed_outlier()).select(
        "path", "pos", "ordem", "linha", "velocidade", "datahora"
    )
    writer = alerts.writeStream.format("parquet").option("path", table).outputMode("append")
    return _run(writer, checkpoint, until_done)
