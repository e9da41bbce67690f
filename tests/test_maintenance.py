"""Table maintenance on small tables built here, with the edge rows of each job."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import dedupe
from fleetlake.plans import maintenance
from fleetlake.schema import POSITIONS_SCHEMA
from fleetlake.sources import tables

T0 = dt.datetime(2024, 4, 25)


def rows(spark, spec):
    """Made-up positions rows for the test. spec: (id, linha, datahora); other columns filled in."""
    data = [
        (i, f"A{i:05d}", linha, 10.0, ts, -43.2, -22.9, ts.date())
        for i, linha, ts in spec
    ]
    return spark.createDataFrame(data, POSITIONS_SCHEMA)


def table_of(spark, workdir, name, df):
    path = f"{workdir}/{name}"
    tables.append_positions(df, path)
    return tables.register_positions_table(spark, name + workdir[-6:].replace("-", "_"), path)


def test_add_day_partitions_is_idempotent(spark, workdir):
    t = table_of(spark, workdir, "p", rows(spark, [(1, "232", T0)]))
    rep = maintenance.add_day_partitions(spark, t).collect()
    assert len(rep) == 17
    assert rep[0].lower_bound == T0 and rep[0].upper_bound == T0 + dt.timedelta(days=1)
    parts = spark.sql(f"SHOW PARTITIONS {t}").count()
    maintenance.add_day_partitions(spark, t)
    assert spark.sql(f"SHOW PARTITIONS {t}").count() == parts == 17
    assert spark.table(t).count() == 1


def test_add_partitions_for_data_covers_empty_days(spark, workdir):
    src = rows(spark, [(1, "232", T0 + dt.timedelta(hours=5)), (2, "232", dt.datetime(2024, 4, 28, 23))])
    t = table_of(spark, workdir, "t", rows(spark, [(9, "232", T0)]))
    rep = maintenance.add_partitions_for_data(spark, src, t)
    assert [r.dia for r in rep.collect()] == [dt.date(2024, 4, 25 + i) for i in range(4)]
    empty = spark.createDataFrame([], POSITIONS_SCHEMA)
    assert maintenance.add_partitions_for_data(spark, empty, t).count() == 0


def test_backfill_skips_days_the_target_has(spark, workdir):
    src = rows(spark, [
        (1, "232", T0), (2, "232", T0 + dt.timedelta(hours=1)), (3, "232", T0 + dt.timedelta(hours=2)),
        (4, "232", dt.datetime(2024, 4, 27, 1)), (5, "232", dt.datetime(2024, 4, 27, 2)), (6, "232", dt.datetime(2024, 4, 27, 3)),
    ])
    target = f"{workdir}/target"
    tables.append_positions(rows(spark, [(100, "232", dt.datetime(2024, 4, 27, 1))]), target)
    rep = {r.dia: (r.status, r.existing_rows, r.copied_rows) for r in maintenance.backfill_days(spark, src, target).collect()}
    assert rep == {
        dt.date(2024, 4, 25): ("OK", 0, 3),
        dt.date(2024, 4, 26): ("OK", 0, 0),
        dt.date(2024, 4, 27): ("SKIPPED", 1, 0),
    }
    after = tables.read_positions(spark, target)
    assert after.count() == 4
    assert after.filter(F.col("dia") == dt.date(2024, 4, 25)).filter(F.col("id") <= 100).count() == 0
    again = {r.dia: r.status for r in maintenance.backfill_days(spark, src, target).collect()}
    assert again[dt.date(2024, 4, 25)] == "SKIPPED" and tables.read_positions(spark, target).count() == 4


def test_purge_keeps_null_lines_and_rows_outside_the_range(spark, workdir):
    ms = dt.timedelta(milliseconds=1)
    t = table_of(spark, workdir, "purge", rows(spark, [
        (1, "999", T0 - ms),
        (2, "999", T0),
        (3, "232", T0 + dt.timedelta(hours=8)),
        (4, None, T0 + dt.timedelta(hours=9)),
        (5, "999", dt.datetime(2024, 5, 12) - ms),
        (6, "999", dt.datetime(2024, 5, 12)),
        (7, " 232", T0 + dt.timedelta(hours=10)),
    ]))
    rep = {r.dia: r.removed for r in maintenance.purge_lines(spark, t).collect()}
    assert len(rep) == 17 and rep[dt.date(2024, 4, 25)] == 2 and rep[dt.date(2024, 5, 11)] == 1
    assert sum(rep.values()) == 3
    left = sorted(r.id for r in spark.table(t).collect())
    assert left == [1, 3, 4, 6]
    assert "dia=2024-05-11" not in [r.partition for r in spark.sql(f"SHOW PARTITIONS {t}").collect()]
    assert sum(r.removed for r in maintenance.purge_lines(spark, t).collect()) == 0
    assert sorted(r.id for r in spark.table(t).collect()) == left


def test_cluster_keeps_rows_and_orders_each_day(spark, workdir, sf001):
    src = tables.read_positions(spark, f"{sf001}/positions.parquet")
    t = table_of(spark, workdir, "clu", src)
    maintenance.add_day_partitions(spark, t, dt.date(2024, 3, 1), dt.date(2024, 3, 1))  # an empty day
    out = maintenance.cluster_table(spark, t)
    assert "dia=2024-03-01" in [r.partition for r in spark.sql(f"SHOW PARTITIONS {t}").collect()]
    assert out.exceptAll(src).count() == 0 and src.exceptAll(out).count() == 0
    one_day = spark.table(t).filter(F.col("dia") == dt.date(2024, 5, 7)).toPandas()
    files = spark.table(t).filter(F.col("dia") == dt.date(2024, 5, 7)).select(F.input_file_name().alias("f"), "linha", "datahora").toPandas()
    for _, part in files.groupby("f", sort=False):
        keys = list(zip(part.linha.fillna(""), part.datahora))
        assert keys == sorted(keys) or part.linha.isna().any()
    assert len(one_day) > 0


def test_deduplicate_table_keeps_first_copy(spark, workdir):
    a = (1, "232", T0 + dt.timedelta(hours=1))
    df = rows(spark, [a, (2, "232", T0 + dt.timedelta(hours=2)), (3, "232", T0 + dt.timedelta(hours=3))])
    copy = rows(spark, [(3, "232", T0 + dt.timedelta(hours=1))]).withColumn("ordem", F.lit("A00001"))
    other_day = rows(spark, [(4, "232", dt.datetime(2024, 4, 26, 1))])
    t = table_of(spark, workdir, "dd", df.unionByName(copy.withColumn("id", F.lit(7).cast("long"))).unionByName(other_day))
    out = sorted(r.id for r in maintenance.deduplicate_table(spark, t).collect())
    assert out == [1, 2, 3, 4]
    assert sorted(r.id for r in maintenance.deduplicate_table(spark, t).collect()) == out


def test_a_large_set_of_copies_never_reaches_one_task(spark, workdir, monkeypatch):
    same = rows(spark, [(1, "232", T0)]).drop("id").crossJoin(spark.range(5, 305))
    t = table_of(spark, workdir, "many", same.unionByName(rows(spark, [(1, "3", T0)])))
    staged = []
    real = maintenance.materialize
    monkeypatch.setattr(maintenance, "materialize", lambda df, name: staged.append(real(df, name)) or staged[-1])
    monkeypatch.setattr(maintenance, "MANY_COPIES", 299)
    assert sorted(r.id for r in maintenance.deduplicate_table(spark, t).collect()) == [1, 5]
    assert [s.count() for s in staged] == [2]


def test_copies_are_dropped_in_the_sort_that_orders_a_day(spark):
    nan, minus = float("nan"), -0.0
    odd = [  # made-up reports: id, then ordem, linha, velocidade, longitude, latitude
        (9, None, None, None, None, None), (3, None, None, None, None, None),
        (4, "A", "3", nan, minus, 1.0), (8, "A", "3", nan, 0.0, 1.0),
        (5, "A", "3", 1.0, 0.0, 1.0), (6, "A ", "3", 1.0, 0.0, 1.0),
        (7, "B", "3", 1.0, 0.0, 1.0), (7, "B", "3", 1.0, 0.0, 1.0),
    ]
    df = spark.createDataFrame([(i, o, li, v, T0, lon, lat, T0.date()) for i, o, li, v, lon, lat in odd], POSITIONS_SCHEMA)
    ranges = df.repartitionByRange(2, "dia", "linha", "datahora")
    sorted_way = dedupe.deduplicate(ranges, in_order=True).sortWithinPartitions("dia", "linha", "datahora")
    found = sorted(str(r) for r in sorted_way.collect())
    assert found == sorted(str(r) for r in dedupe.deduplicate(df).collect()) and len(found) == 5
    plan = sorted_way._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)


def test_backfill_isolates_a_failing_day(spark, workdir, monkeypatch):
    src = rows(spark, [(1, "232", T0), (2, "232", dt.datetime(2024, 4, 26, 1))])
    target = f"{workdir}/target"
    real = tables.append_positions

    def flaky(df, path):
        # fail any write that includes 2024-04-26, as a lost storage write would
        if df.filter(F.col("dia") == dt.date(2024, 4, 26)).limit(1).count():
            raise RuntimeError("made-up write failure")
        real(df, path)

    monkeypatch.setattr(tables, "append_positions", flaky)
    rep = {r.dia: (r.status, r.copied_rows) for r in maintenance.backfill_days(spark, src, target).collect()}
    assert rep == {dt.date(2024, 4, 25): ("OK", 1), dt.date(2024, 4, 26): ("FAILED", 0)}
    monkeypatch.setattr(tables, "append_positions", real)
    rep = {r.dia: r.status for r in maintenance.backfill_days(spark, src, target).collect()}
    assert rep == {dt.date(2024, 4, 25): "SKIPPED", dt.date(2024, 4, 26): "OK"}
    assert tables.read_positions(spark, target).count() == 2


def test_rewritten_days_stay_in_the_table_folder(spark, workdir):
    name = "inplace" + workdir[-6:].replace("-", "_")
    path = f"{workdir}/{name}"
    tables.append_positions(rows(spark, [(1, "999", T0), (2, "232", T0), (3, "999", dt.datetime(2024, 4, 26, 1))]), path)
    t = tables.register_positions_table(spark, name, path)
    maintenance.purge_lines(spark, t)
    tables.append_positions(rows(spark, [(4, "232", T0 + dt.timedelta(hours=1))]), path)
    spark.catalog.refreshTable(t)
    assert sorted(r.id for r in spark.table(t).collect()) == sorted(r.id for r in tables.read_positions(spark, path).collect()) == [2, 4]
