"""Streaming jobs on a small made-up feed landed in two arrivals, with a restart between
them and a third run that finds nothing new."""

import datetime as dt
import json
import re

from pyspark.sql import functions as F

from fleetlake.operators.filters import speed_outlier
from fleetlake.sources import tables
from fleetlake.streaming import feed_stream as fs

T0 = dt.datetime(2024, 5, 7, 12)
MS0 = 1715094000000  # 2024-05-07 12:00 on the local clock


def rec(ordem, ms, speed="10", lat="-22,9", linha="232"):
    # a made-up feed record
    return {"ordem": ordem, "linha": linha, "velocidade": speed, "latitude": lat, "longitude": "-43,2", "datahoraservidor": str(ms)}


def land(spark, landing, files):
    rows = [(p, json.dumps(recs) if not isinstance(recs, str) else recs, T0 + dt.timedelta(minutes=i)) for i, (p, recs) in enumerate(files)]
    spark.createDataFrame(rows, fs.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


FIRST = [
    ("2024-05-07/a.json", [rec("A00001", MS0), rec("A00001", MS0), rec("A00002", MS0, speed="130")]),
    ("2024-05-07/b.json", [rec("A00001", MS0 + 60000, speed="-1"), 5]),
]
SECOND = [
    ("2024-05-08/c.json", [rec("A00001", MS0 - 86400000)]),  # late file, a day-old record
    ("2024-05-08/d.json", "[{"),  # cut off
    ("2024-05-08/e.json", [rec("A00002", MS0 + 3600000, linha=" 232")]),
]


def test_stream_loads_each_file_once(spark, workdir):
    landing, table, ck = f"{workdir}/landing", f"{workdir}/positions", f"{workdir}/ck"
    tables.append_positions(
        spark.createDataFrame([(41, "Z00001", "3", 0.0, T0, -43.0, -22.0, T0.date())], tables.POSITIONS_SCHEMA), table
    )
    land(spark, landing, FIRST)
    fs.load_new_files(fs.feed_stream(spark, landing), table, ck, rejects=f"{workdir}/rejects")
    assert tables.read_positions(spark, table).count() == 1 + 4
    land(spark, landing, SECOND)
    fs.load_new_files(fs.feed_stream(spark, landing), table, ck, rejects=f"{workdir}/rejects")
    fs.load_new_files(fs.feed_stream(spark, landing), table, ck, rejects=f"{workdir}/rejects")
    out = tables.read_positions(spark, table)
    assert out.count() == 1 + 6
    new = out.filter(F.col("id") > 41)
    assert new.select("id").distinct().count() == 6
    assert {r.dia for r in new.select("dia").distinct().collect()} == {dt.date(2024, 5, 6), dt.date(2024, 5, 7)}
    assert spark.read.parquet(f"{workdir}/rejects").count() == 1


def test_running_aggregates_and_alerts(spark, workdir):
    landing = f"{workdir}/landing"
    land(spark, landing, FIRST)
    counts, latest, alerts = f"{workdir}/counts", f"{workdir}/latest", f"{workdir}/alerts"
    for _ in range(2):
        fs.line_hour_counts(fs.feed_stream(spark, landing), counts, f"{workdir}/ck1")
        fs.latest_positions(fs.feed_stream(spark, landing), latest, f"{workdir}/ck2")
        fs.speed_alerts(fs.feed_stream(spark, landing), alerts, f"{workdir}/ck3")
        if _ == 0:
            # compact after the first run; the second run's batches are read on top of it
            assert fs.compact_update_log(spark, counts, ["linha", "window_start"]) is not None
            fs.compact_update_log(spark, latest, ["ordem"])
            land(spark, landing, SECOND)
    got = {(r.linha, r.window_start): r.reports for r in fs.read_line_hour_counts(spark, counts).collect()}
    assert got == {("232", T0): 4, ("232", T0 - dt.timedelta(days=1)): 1, (" 232", T0 + dt.timedelta(hours=1)): 1}
    last = {r.ordem: (r.datahora, r.velocidade) for r in fs.read_latest_positions(spark, latest).collect()}
    assert last == {"A00001": (T0 + dt.timedelta(minutes=1), -1.0), "A00002": (T0 + dt.timedelta(hours=1), 10.0)}
    al = sorted((r.path, r.pos) for r in spark.read.parquet(alerts).collect())
    assert al == [("2024-05-07/a.json", 2), ("2024-05-07/b.json", 0)]


def test_stream_straight_from_json_files(spark, workdir):
    from fleetlake.sources import feed

    root, table, ck = f"{workdir}/feed", f"{workdir}/positions", f"{workdir}/ck"
    import os

    os.makedirs(f"{root}/2024-05-07/retry")
    with open(f"{root}/2024-05-07/a.json", "w") as fh:
        json.dump([rec("A00001", MS0), rec("A00002", MS0)], fh)
    with open(f"{root}/2024-05-07/notes.txt", "w") as fh:
        fh.write("made-up note, not a feed file")
    fs.load_new_files(feed.stream_feed_folder(spark, root), table, ck)
    with open(f"{root}/2024-05-07/retry/b.json", "w") as fh:
        json.dump([rec("A00003", MS0 + 1000)], fh)
    fs.load_new_files(feed.stream_feed_folder(spark, root), table, ck)
    fs.load_new_files(feed.stream_feed_folder(spark, root), table, ck)
    out = tables.read_positions(spark, table)
    assert sorted(r.ordem for r in out.collect()) == ["A00001", "A00002", "A00003"]
    assert out.select("id").distinct().count() == 3


def test_compaction_keeps_current_rows(spark, workdir):
    table = f"{workdir}/log"
    # made-up update batches of a running count
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 3)]]):
        spark.createDataFrame(rows, "k string, n long").write.parquet(f"{table}/batch_id={batch_id}")
        if batch_id == 1:
            assert fs.compact_update_log(spark, table, ["k"]) == 1
    want = {"a": 2, "b": 3, "c": 5}
    assert {r.k: r.n for r in fs.current_rows(spark, table, ["k"]).collect()} == want
    assert fs.compact_update_log(spark, table, ["k"]) == 3
    assert {r.k: r.n for r in fs.current_rows(spark, table, ["k"]).collect()} == want


def test_batch_load_between_streams_hides_nothing(spark, workdir):
    from fleetlake.plans import ingest

    landing, table, ck = f"{workdir}/landing", f"{workdir}/positions", f"{workdir}/ck"
    land(spark, landing, FIRST)
    fs.load_new_files(fs.feed_stream(spark, landing), table, ck)
    ingest.load_feed(spark, spark.read.parquet(landing), table)
    land(spark, landing, SECOND)
    fs.load_new_files(fs.feed_stream(spark, landing), table, ck)
    out = tables.read_positions(spark, table)
    assert out.count() == 4 + 4 + 2 == out.select("id").distinct().count()


def test_repeated_batch_is_written_once(spark, workdir):
    table = f"{workdir}/positions"
    land(spark, f"{workdir}/landing", FIRST)
    batch, sink = spark.read.parquet(f"{workdir}/landing"), fs._PositionsSink(table, f"{workdir}/ledger", None, "America/Sao_Paulo")
    sink(batch, 0)
    sink(batch, 0)
    assert tables.read_positions(spark, table).count() == 4


def test_hours_do_not_depend_on_the_session_zone(spark):
    from fleetlake.functions.time import clock_hour

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        times = spark.sql("SELECT explode(array(TIMESTAMP_NTZ'2024-03-10 02:30:01.5', TIMESTAMP_NTZ'2024-03-10 03:30:00')) AS t")
        hours = times.select(clock_hour(F.col("t")).alias("h"))
        assert hours.dtypes == [("h", "timestamp_ntz")]
        assert [r.h for r in hours.collect()] == [dt.datetime(2024, 3, 10, 2), dt.datetime(2024, 3, 10, 3)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def filters(rows):
    """The filters of the plan, apart from the columns."""
    return [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]


def test_alerts_choose_records_without_parsing_them_again(spark, sf001):
    rows = fs.accepted_stream(spark.read.parquet(f"{sf001}/feed_files.parquet")).filter(speed_outlier())
    assert filters(rows) and not any("variant" in line.lower() for line in filters(rows))


def test_counts_choose_records_without_parsing_them_again(spark, sf001):
    rows = fs.accepted_stream(spark.read.parquet(f"{sf001}/feed_files.parquet")).groupBy("linha", "datahora").count()
    assert filters(rows) and not any("variant" in line.lower() for line in filters(rows))


def test_records_are_read_by_code_small_enough_to_compile(spark, sf001, capsys):
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        fs.accepted_stream(spark.read.parquet(f"{sf001}/feed_files.parquet")).filter(speed_outlier()).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # bytes; the JVM leaves larger methods to its interpreter


def test_a_stream_spreads_the_files_of_one_arrival(spark, workdir):
    # made-up files, landed together in one Parquet file
    land(spark, f"{workdir}/landing", [(f"2024-05-07/{i}.json", [rec("A00001", MS0 + i)]) for i in range(40)])
    rows = fs.accepted_stream(fs.feed_stream(spark, f"{workdir}/landing")).select("path", F.spark_partition_id().alias("task"))
    fs._run(rows.writeStream.format("parquet").option("path", f"{workdir}/out"), f"{workdir}/ck", until_done=True)
    out = spark.read.parquet(f"{workdir}/out")
    assert out.count() == 40 and out.select("task").distinct().count() == spark.sparkContext.defaultParallelism
