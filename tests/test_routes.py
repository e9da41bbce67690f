"""Progress along routes and waiting times against plain Python over the same path points."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import grid, routes
from fleetlake.plans import spatial_jobs
from fleetlake.plans.exploration import positions
from fleetlake.schema import POSITIONS_SCHEMA
from fleetlake.session import with_once
from test_encounters import metres


@pytest.fixture(scope="module")
def paths(spark, sf001):
    return spatial_jobs.line_paths(spark, sf001)


def along_paths(paths):
    points = defaultdict(list)
    for p in paths.orderBy("linha", "seq").collect():
        line = points[p.linha]
        line.append((p.seq, (p.longitude, p.latitude), line[-1][2] + metres(line[-1][1], (p.longitude, p.latitude)) if line else 0.0))
        assert p.along_m == pytest.approx(line[-1][2])
    return points


def test_progress_is_at_the_nearest_path_point(spark, sf001, paths):
    points, want, last = along_paths(paths), {}, {}
    for r in positions(spark, sf001).orderBy("datahora", "id").collect():
        where = (r.longitude, r.latitude)
        if r.linha not in points or None in where or where == (0, 0) or not abs(r.latitude) <= 90:
            continue
        off, seq, along = min((metres(where, p), seq, along) for seq, p, along in points[r.linha])
        if off > 1000:
            continue
        before, key = last.get((r.ordem, r.linha)), (r.ordem, r.linha)
        recent = r.ordem is not None and before and r.datahora - before[0] <= dt.timedelta(minutes=30)
        want[r.id] = seq, (along > before[1]) - (along < before[1]) if recent else None
        last[key] = r.datahora, along
    got = routes.route_progress(positions(spark, sf001), paths).collect()
    assert len(got) == len(want) > 10_000
    assert {r.id: (r.seq, r.direction) for r in got} == want


def test_waiting_times(spark):
    """Two buses made up for the test run up and down a path of 10 km."""
    paths = spark.createDataFrame([("232", i, 0.0, 0.0, 1000.0 * i) for i in range(11)], "linha string, seq long, longitude double, latitude double, along_m double")
    at = lambda minutes: dt.datetime(2024, 5, 7, 8) + dt.timedelta(minutes=minutes)
    moves = [("A", 0, 4000.0), ("A", 10, 6000.0), ("B", 10, 4000.0), ("B", 20, 8000.0), ("B", 24, 3000.0), ("A", 40, 6000.0), ("A", 71, 1000.0), ("A", 80, 5000.0)]
    rows = [(i, bus, "232", at(m), along) for i, (bus, m, along) in enumerate(moves)]
    progress = spark.createDataFrame([*rows, (99, None, "232", at(0), 9000.0)], "id long, ordem string, linha string, datahora timestamp_ntz, along_m double")
    got = {(r.direction, r.hora): (r.passes, r.wait_minutes) for r in routes.waiting_times(progress, paths).collect()}
    # Up at minutes 5, 12.5 and 80; down at 22.4. A's way down took over half an hour and does not count.
    assert got[1, 8] == (2, pytest.approx(7.5 / 2)) and got[1, 9] == (1, pytest.approx(67.5 / 2)) and got[-1, 8] == (1, None)


def test_vehicle_is_matched_with_the_line_it_followed(spark):
    """Made-up reports: a bus that calls itself line 3 but drives along line 232."""
    at, cells = dt.datetime(2024, 5, 7, 8), [("232", x) for x in range(5)] + [("3", x) for x in (0, 7, 8)] + [("100", x) for x in range(5)]
    lon = lambda cell: math.degrees((cell * 500 + 250) / 6378137)
    rows = [(i, "A", text, 1.0, at, lon(x), 0.001, at.date()) for i, (text, x) in enumerate([("3", 0), ("3", 1), (None, 2), ("232 ", 3), ("3", 30)])]
    rows += [(9, "B", None, 1.0, at, lon(40), 0.001, at.date()), (10, None, "3", 1.0, at, lon(0), 0.001, at.date()), (11, "C", "3", 1.0, at, lon(0), 0.001, at.date())]
    table = spark.createDataFrame([(line, x, 0) for line, x in cells], "linha string, cell_x long, cell_y long")
    got = {tuple(r) for r in routes.match_lines(spark.createDataFrame(rows, POSITIONS_SCHEMA), table).collect()}
    day = at.date()
    assert got == {("A", day, 5, "3", 1, "100", 4), ("B", day, 1, None, 0, None, 0), ("C", day, 1, "3", 1, "3", 1)}


def test_lines_are_dealt_over_the_task_slots(spark):
    """Made-up cells of many short lines, which together are few bytes."""
    cells = spark.range(400).selectExpr("concat('L', id % 40) AS linha", "id AS cell_x", "0L AS cell_y", "9L AS reports").repartition(8)
    assert grid.line_corridors(cells).select(F.spark_partition_id()).distinct().count() > 1


def test_costly_column_is_computed_once(spark):
    found = with_once(spark.range(9), "root", F.sqrt("id")).filter("root > 1").select("root", (F.col("root") * F.col("root")).alias("square"))
    assert found._jdf.queryExecution().optimizedPlan().toString().count("SQRT") == 1
    assert [round(r.square) for r in found.collect()] == list(range(2, 9))
