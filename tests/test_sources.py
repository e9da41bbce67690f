"""Readers over real files: a feed folder, a flat lake of snapshot files and GeoJSON."""

import datetime as dt
import json
import os

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.operators import boundaries as B
from fleetlake.plans import ingest
from fleetlake.sources import boundaries, feed, lake

# A made-up feed record: one bus at 2024-05-07 00:00 local time.
REC = {"ordem": "A00001", "linha": "232", "velocidade": "12", "latitude": "-22,9",
       "longitude": "-43,2", "datahoraservidor": "1715050800000"}


def test_feed_folder_reads_json_files_at_any_depth(spark, workdir):
    root = f"{workdir}/feed"
    os.makedirs(f"{root}/2024-05-07/retry")
    with open(f"{root}/2024-05-07/a.json", "w") as fh:
        json.dump([REC, REC], fh)
    with open(f"{root}/2024-05-07/retry/b.json", "w") as fh:
        json.dump([REC, 5], fh)
    with open(f"{root}/2024-05-07/notes.txt", "w") as fh:
        fh.write("not a feed file")
    with open(f"{root}/2024-05-07/c.json", "w") as fh:
        fh.write('[{"ordem": ')
    files = feed.read_feed_folder(spark, root)
    assert sorted(r.path for r in files.collect()) == [
        "2024-05-07/a.json", "2024-05-07/c.json", "2024-05-07/notes.txt", "2024-05-07/retry/b.json"]
    report = {r.path: (r.outcome, r.accepted, r.rejected) for r in ingest.feed_file_report(files).collect()}
    assert report == {"2024-05-07/a.json": ("ok", 2, 0), "2024-05-07/retry/b.json": ("ok", 1, 1),
                      "2024-05-07/c.json": ("failed", 0, 0)}
    assert files.filter(F.col("modified_at").isNull()).count() == 0


def test_flat_lake_selects_by_file_name(spark, workdir):
    root = f"{workdir}/lake"
    os.makedirs(root)
    t = dt.datetime(2024, 5, 7, 10)
    pd.DataFrame({"ordem": ["A1", "A2"], "latitude": [-22.9, -22.8], "datahora": [t, t - dt.timedelta(hours=11)]}).to_parquet(
        f"{root}/2024-05-07_10-00-00_c00_000000.parquet")
    pd.DataFrame({"ordem": ["A3"], "latitude": [-22.7], "note": ["x"], "datahora": [t]}).to_parquet(
        f"{root}/2024-05-07_11-00-00_c00_000001.parquet")
    pd.DataFrame({"ordem": ["A4"], "latitude": [-22.6], "datahora": [t + dt.timedelta(days=1)]}).to_parquet(
        f"{root}/2024-05-08_10-00-00_c00_000002.parquet")
    day = lake.read_lake_day(spark, root, "2024-05-07")
    assert sorted(r.ordem for r in day.collect()) == ["A1", "A2", "A3"]  # A2 is of 05-06, kept by file name
    both = lake.union_selections([lake.read_lake_day(spark, root, d) for d in ("2024-05-07", "2024-05-08")])
    assert both.count() == 4 and "note" in both.columns
    assert both.filter(F.col("note").isNotNull()).count() == 1
    times = {r.ordem: r.datahora for r in day.collect()}
    assert times["A1"] == t and times["A2"] == t - dt.timedelta(hours=11)


def test_geojson_boundaries(spark, workdir):
    # made-up rectangles: a city with a hole and an island, and a neighbour
    def rect(w, s, e, n):
        return [[w, s], [e, s], [e, n], [w, n], [w, s]]

    fc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"CD_MUN": "1", "NM_MUN": "Cidade"},
         "geometry": {"type": "MultiPolygon", "coordinates": [
             [rect(-43.8, -23.05, -43.1, -22.75), rect(-43.5, -22.95, -43.4, -22.9)],
             [rect(-43.2, -23.1, -43.15, -23.07)]]}},
        {"type": "Feature", "properties": {"CD_MUN": "2", "NM_MUN": "Vizinha"},
         "geometry": {"type": "Polygon", "coordinates": [rect(-43.09, -23.0, -42.95, -22.85)]}},
    ]}
    path = f"{workdir}/b.geojson"
    with open(path, "w") as fh:
        json.dump(fc, fh)
    b = boundaries.read_boundaries(spark, path)
    outline = B.boundary_outline(b)
    assert outline.filter("NM_MUN = 'Cidade'").count() == 15 and outline.filter("NM_MUN = 'Vizinha'").count() == 5
    pts = spark.createDataFrame(
        [(1, -43.6, -22.8), (2, -43.45, -22.92), (3, -43.17, -23.08), (4, -43.0, -22.9), (5, -42.0, -22.0), (6, float("nan"), 1.0)],
        "id long, longitude double, latitude double")
    got = {r.CD_MUN: r.total for r in B.positions_by_municipality(pts, b).collect()}
    assert got == {"1": 2, "2": 1, None: 3}
    out = sorted(r.id for r in B.positions_outside(pts, b, "Cidade").collect())
    assert out == [2, 4, 5]
