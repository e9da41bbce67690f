"""Tables derived for one use: reports by place, and vehicles per line and week."""

import datetime as dt
import glob
from collections import defaultdict

import oracle
import pyarrow.parquet as pq
import pytest

from fleetlake.plans import fleetsize, spatial_jobs
from fleetlake.plans.exploration import positions
from fleetlake.sources import bymap


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_reads_few_row_groups(spark, data_root, workdir, scale):
    d, copy = f"{data_root}/{scale}", f"{workdir}/by-place"
    rows = positions(spark, d)
    bymap.write_by_place(rows, copy)
    stored = spark.read.parquet(copy)
    assert stored.exceptAll(rows).count() == 0 and stored.count() == rows.count()
    oracle.assert_same(spatial_jobs.reports_in_map_window(spark, d, copy=copy), oracle.duck(d), spatial_jobs.REPORTS_IN_MAP_WINDOW_SQL)
    groups = [g for f in glob.glob(f"{copy}/*.parquet") for g in row_group_ranges(f)]
    hit = [g for g in groups if g is None or (g[0] <= -43.40 and g[1] >= -43.45 and g[2] <= -22.88 and g[3] >= -22.92)]
    assert len(groups) >= 20 and len(hit) <= len(groups) / 2


def row_group_ranges(path):
    meta = pq.ParquetFile(path).metadata
    for i in range(meta.num_row_groups):
        columns = {meta.row_group(i).column(c).path_in_schema: meta.row_group(i).column(c).statistics for c in range(meta.num_columns)}
        lon, lat = columns["longitude"], columns["latitude"]
        yield (lon.min, lon.max, lat.min, lat.max) if lon.has_min_max and lat.has_min_max else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_map_tiles(spark, data_root, scale):
    d = f"{data_root}/{scale}"
    oracle.assert_same(spatial_jobs.map_tile_counts(spark, d), oracle.duck(d), spatial_jobs.MAP_TILE_COUNTS_SQL)


def test_weekly_vehicles_come_from_summaries_of_changed_days(spark, data_root, workdir):
    rows, path = positions(spark, f"{data_root}/sf0.1"), f"{workdir}/summaries"
    late = "dia = '2024-05-02' AND id % 3 = 0 OR dia = '2024-05-11'"
    before = fleetsize.update_vehicle_summaries(rows.filter(f"NOT ({late})"), path)
    assert dt.date(2024, 5, 11) not in before and len(before) > 20
    assert fleetsize.update_vehicle_summaries(rows, path) == [dt.date(2024, 5, 2), dt.date(2024, 5, 11)]
    assert fleetsize.update_vehicle_summaries(rows, path) == []
    seen = defaultdict(set)
    for r in rows.select("linha", "dia", "ordem").distinct().collect():
        seen[r.linha, r.dia].add(r.ordem)
    got = {(r.linha, r.dia): r.vehicles for r in fleetsize.vehicles_by_line(fleetsize.read_summaries(spark, path)).collect()}
    assert got.keys() == seen.keys()
    week = lambda line, day: set().union(*(seen.get((line, day - dt.timedelta(days=i)), ()) for i in range(7))) - {None}
    errors = sorted(abs(got[k] - len(week(*k))) / max(1, len(week(*k))) for k in got)
    assert errors[int(len(errors) * 0.95)] <= 0.05 and errors[-1] <= 0.15
