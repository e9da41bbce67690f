"""Trajectory jobs against single-machine SQL windows, on the given tables and on a
made-up vehicle whose reports cross an hour bucket and midnight."""

import datetime as dt

import pytest

import oracle
from fleetlake.operators import trajectory
from fleetlake.plans import trajectory_jobs as J
from fleetlake.schema import POSITIONS_SCHEMA

CASES = [
    (J.line_features, J.LINE_FEATURES_SQL),
    (J.vehicle_day_summary, J.VEHICLE_DAY_SUMMARY_SQL),
    (J.jump_outliers, J.JUMP_OUTLIERS_SQL),
    (J.vehicle_report_gaps, J.VEHICLE_REPORT_GAPS_SQL),
    (J.trip_segments, J.TRIP_SEGMENTS_SQL),
    (J.latest_vehicle_position, J.LATEST_VEHICLE_POSITION_SQL),
    (J.vehicle_line_changes, J.VEHICLE_LINE_CHANGES_SQL),
    (J.repair_line_codes, J.REPAIR_LINE_CODES_SQL),
    (J.bus_bunching, J.BUS_BUNCHING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_equivalent_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    oracle.assert_same(job(spark, d), oracle.duck(d), sql)


def test_previous_report_across_buckets_and_midnight(spark):
    t = dt.datetime(2024, 5, 7, 23, 50)
    data = [
        (1, "A00001", "232", 10.0, t, -43.2, -22.9),
        (2, "A00001", "232", 10.0, t + dt.timedelta(minutes=20), -43.21, -22.9),  # next hour, next day
        (3, "A00001", "232", 10.0, t + dt.timedelta(minutes=20), -43.21, -22.9),  # a repeat
        (4, "A00001", "232", 10.0, t + dt.timedelta(hours=5), -43.3, -22.9),  # after a silence
        (5, None, "232", 10.0, t, -43.2, -22.9),
        (6, "A00002", "232", None, t + dt.timedelta(minutes=1), float("nan"), None),
    ]
    df = spark.createDataFrame([(*r, r[4].date()) for r in data], POSITIONS_SCHEMA)
    f = {r.id: r for r in trajectory.line_features(df).collect()}
    assert f[1].gap_seconds is None and f[5].prev_longitude is None
    assert f[2].gap_seconds == 1200.0 and f[2].prev_longitude == -43.2
    assert f[3].gap_seconds == 0.0 and f[3].prev_longitude == -43.21
    assert f[2].weekday == 3 and f[1].weekday == 2  # Wednesday after Tuesday
    gaps = trajectory.report_gaps(df).collect()
    assert [(g.gap_start, g.gap_minutes) for g in gaps] == [(t + dt.timedelta(minutes=20), 280.0)]
    trips = sorted(trajectory.trip_segments(df).collect(), key=lambda r: (r.ordem, r.trip_start))
    a = [r for r in trips if r.ordem == "A00001"]
    assert [(r.trip_start, r.reports) for r in a] == [(t, 3), (t + dt.timedelta(hours=5), 1)]
    assert a[0].distance_km > 0 and a[1].distance_km == 0.0
    latest = {r.ordem: r.id for r in trajectory.latest_position(df).collect()}
    assert latest == {"A00001": 4, "A00002": 6}
