"""Bunched buses against a comparison of all reports, and line codes taken from neighbours."""

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from fleetlake.functions.geo import boxes
from fleetlake.operators import encounters, linecodes
from fleetlake.schema import POSITIONS_SCHEMA

MIDNIGHT = dt.datetime(2024, 5, 8)


def table(spark, rows):
    return spark.createDataFrame([(*r, r[4].date()) for r in rows], POSITIONS_SCHEMA)


def metres(a, b):
    lon1, lat1, lon2, lat2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(min(1, h)))


def mercator(lon, lat):
    return 6378137 * math.radians(lon), 6378137 * math.asinh(math.tan(math.radians(lat)))


def all_meetings(rows):
    moving, last = [], {}
    for i, bus, line, _, time, lon, lat in sorted(rows, key=lambda r: (r[4], r[0])):
        if bus is None or lon is None or (lon, lat) == (0, 0):
            continue
        at = mercator(lon, lat)
        if bus in last and time - last[bus][0] <= dt.timedelta(minutes=30):
            moving.append((line, bus, time, (lon, lat), at[0] - last[bus][1][0], at[1] - last[bus][1][1]))
        last[bus] = time, at
    found = defaultdict(list)
    for la, a, ta, pa, xa, ya in moving:
        for lb, b, tb, pb, xb, yb in moving:
            if la == lb and la is not None and a < b and abs(ta - tb) <= dt.timedelta(minutes=2) and xa * xb + ya * yb > 0 and metres(pa, pb) <= 500:
                found[la, ta.date(), a, b].append(ta)
    return {(*k, len(v), min(v), max(v)) for k, v in found.items()}


def test_meetings_across_cells_and_midnight(spark):
    """Buses made up for the test wander around four places at once: the city, the date line, the
    pole and the equator."""
    draw = random.Random(5)
    rows = []
    for i in range(900):
        lon, lat = draw.choice([(-43.2, -22.9), (179.9999, 10.0), (20.0, 89.99), (0.0, 0.0)])
        lon += draw.uniform(-0.01, 0.01) * (180 if lat > 80 else 1)
        point = draw.choice([(lon - 360 * (lon > 180), lat + draw.uniform(-0.008, 0.008))] * 12 + [(0.0, 0.0), (None, None)])
        time = MIDNIGHT + dt.timedelta(seconds=draw.randint(-3000, 3000))
        rows.append((i, draw.choice(["A1", "A2", "B1", "C1", None]), draw.choice(["232", "232", "3", None]), 10.0, time, *point))
    rows += [(1000 + i, *r[1:]) for i, r in enumerate(rows[:50])]  # loaded twice
    want = all_meetings(rows)
    assert len(want) >= 8
    assert {tuple(r) for r in encounters.bunched_vehicles(table(spark, rows)).collect()} == want


def test_both_sides_of_the_meetings_are_one_shuffle(spark):
    rows = [(i, bus, "232", 10.0, MIDNIGHT + dt.timedelta(minutes=i), -43.2 + i / 1e4, -22.9) for i in range(5) for bus in ("A1", "A2")]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a table too large to send to every task
    try:
        met = encounters.bunched_vehicles(table(spark, rows))
        found = met.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert [(r.vehicle_a, r.vehicle_b, r.dia) for r in found] == [("A1", "A2", MIDNIGHT.date())]
    plan = met._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1


def test_boxes_in_reach(spark):
    row = spark.createDataFrame([(-1.0, 9.0, None)], "a double, b double, c double")
    near = boxes([F.col(c) for c in "abc"], [2.0] * 3, [10.0] * 3, neighbours=True)
    assert tuple(row.select(*near).first()) == ([-1, 0], [0, 1], None)
    assert row.select(F.explode(near[2])).count() == 0


def test_codes_from_neighbours(spark):
    at = lambda minutes: MIDNIGHT + dt.timedelta(minutes=minutes)
    texts = [  # bus, minutes, line text, expected code and source
        ("A1", -20, " sv483 - via", "SV483", "reported"),
        ("A1", 10, None, "SV483", "inferred"),  # exactly 30 minutes from both
        ("A1", 40, "SV483", "SV483", "reported"),
        ("A1", 60, "  ", None, None),  # the next report is too late
        ("A1", 91, "SV483", "SV483", "reported"),
        ("A2", 0, "3", "3", "reported"),
        ("A2", 1, None, None, None),  # the neighbours disagree
        ("A2", 1, "", None, None),
        ("A2", 2, "4", "4", "reported"),
        ("A2", 2, None, None, None),  # same time, ordered by id: between 4 and 4X
        ("A2", 2, "4x", "4X", "reported"),
        (None, 0, "3", "3", "reported"),
        (None, 1, None, None, None),
        (None, 2, "3", "3", "reported"),
    ]
    rows = [(i, bus, text, 1.0, at(m), -43.2, -22.9) for i, (bus, m, text, _, _) in enumerate(texts)]
    got = {r.id: (r.code, r.source) for r in linecodes.repair_line_codes(table(spark, rows)).collect()}
    assert got == {i: t[3:] for i, t in enumerate(texts)}
