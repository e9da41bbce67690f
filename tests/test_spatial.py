"""Spatial jobs: equivalent SQL where it applies, brute force elsewhere."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

import oracle
from fleetlake.operators import cellgraph, grid, spatial
from fleetlake.plans import spatial_jobs as S
from fleetlake.plans.exploration import positions
from fleetlake.schema import POSITIONS_SCHEMA

SQL_CASES = [
    (S.georeference_positions, S.GEOREFERENCE_POSITIONS_SQL),
    (S.project_positions_mercator, S.PROJECT_POSITIONS_MERCATOR_SQL),
    (S.density_map, S.DENSITY_MAP_SQL),
    (S.stopped_density_map, S.STOPPED_DENSITY_MAP_SQL),
    (S.grid_support, S.GRID_SUPPORT_SQL),
    (S.grid_outlier_filter, S.GRID_OUTLIER_FILTER_SQL),
    (S.boundary_outline, S.BOUNDARY_OUTLINE_SQL),
    (S.select_boundary, S.SELECT_BOUNDARY_SQL),
    (S.cell_speed_profile, S.CELL_SPEED_PROFILE_SQL),
    (S.line_match_by_vehicle_day, S.LINE_MATCH_BY_VEHICLE_DAY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_equivalent_sql(spark, data_root, scale, job, sql):
    d = f"{data_root}/{scale}"
    oracle.assert_same(job(spark, d), oracle.duck(d), sql)


def test_mercator_values(spark):
    df = spark.createDataFrame(
        [(1, 0.0, 0.0), (2, -43.2, -22.9), (3, 180.0, 85.0511287798066), (4, 1.0, 90.0), (5, float("nan"), 1.0), (6, None, 1.0)],
        "id long, longitude double, latitude double",
    )
    got = {r.id: (r.x, r.y) for r in spatial.project_positions(df).collect()}
    assert abs(got[1][0]) < 1e-6 and abs(got[1][1]) < 1e-6
    assert round(got[2][0], 2) == -4809002.00 and round(got[2][1], 2) == -2619929.80
    assert round(got[3][0], 2) == 20037508.34 and round(got[3][1], 2) == 20037508.34
    assert got[4] == (None, None) and got[5] == (None, None) and got[6] == (None, None)


def _ring_parity(px, py, ring):
    xs = np.array([v["x"] for v in ring])
    ys = np.array([v["y"] for v in ring])
    x1, y1, x2, y2 = xs[:-1], ys[:-1], xs[1:], ys[1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        straddle = (y1[None, :] > py[:, None]) != (y2[None, :] > py[:, None])
        xat = (x2 - x1)[None, :] * (py[:, None] - y1[None, :]) / (y2 - y1)[None, :] + x1[None, :]
        cross = straddle & (px[:, None] < xat)
    return cross.sum(axis=1) % 2 == 1


def brute_force_membership(pts, munis):
    """For every point, the set of CD_MUN containing it (shell odd, holes even)."""
    px, py = pts.longitude.to_numpy(dtype=float), pts.latitude.to_numpy(dtype=float)
    finite = np.isfinite(px) & np.isfinite(py)
    member = [set() for _ in range(len(pts))]
    for _, m in munis.iterrows():
        for part in m.geometry:
            inside = np.zeros(len(pts), dtype=bool)
            for ring in part:
                inside ^= _ring_parity(px, py, ring)
            for i in np.nonzero(inside & finite)[0]:
                member[i].add(m.CD_MUN)
    return member


def test_point_in_polygon_matches_brute_force(spark, sf001):
    pts = pd.read_parquet(f"{sf001}/positions.parquet", columns=["id", "longitude", "latitude"])
    munis = pd.read_parquet(f"{sf001}/municipalities.parquet")
    member = brute_force_membership(pts, munis)
    want = {}
    for m in member:
        for code in m or [None]:
            want[code] = want.get(code, 0) + 1
    got = {r.CD_MUN: r.total for r in S.positions_by_municipality(spark, sf001).collect()}
    assert got == want
    city = set(munis.loc[munis.NM_MUN == "Porto Celeste", "CD_MUN"])
    finite = np.isfinite(pts.longitude.to_numpy(dtype=float)) & np.isfinite(pts.latitude.to_numpy(dtype=float))
    outside = {int(i) for i, m, f in zip(pts.id, member, finite) if f and not (m & city)}
    assert {r.id for r in S.positions_outside_city(spark, sf001).collect()} == outside


def _cells_pdf(sf001, cell=500.0):
    p = pd.read_parquet(f"{sf001}/positions.parquet")
    ok = np.isfinite(p.longitude) & np.isfinite(p.latitude) & (p.latitude.abs() < 90)
    p = p[ok].copy()
    r = 6378137.0
    p["cx"] = np.floor(r * np.radians(p.longitude) / cell).astype("int64")
    p["cy"] = np.floor(r * np.arcsinh(np.tan(np.radians(p.latitude))) / cell).astype("int64")
    p["lk"] = p.linha.fillna("\x00")
    return p


def test_route_core_is_the_largest_stable_set(spark, sf001):
    p = _cells_pdf(sf001)
    counts = p.groupby(["lk", "cx", "cy"]).size().to_dict()
    alive = dict(counts)
    while True:
        keep = {}
        for (lk, cx, cy), n in alive.items():
            block = sum(alive.get((lk, cx + dx, cy + dy), 0) for dx in (-1, 0, 1) for dy in (-1, 0, 1))
            if block >= 5:
                keep[(lk, cx, cy)] = n
        if len(keep) == len(alive):
            break
        alive = keep
    want = {int(i) for i, lk, cx, cy in zip(p.id, p.lk, p.cx, p.cy) if (lk, cx, cy) in alive}
    got = {r.id for r in S.route_core_filter(spark, sf001).collect()}
    assert got == want


def test_corridors_match_a_flood_fill(spark, sf001):
    p = _cells_pdf(sf001)
    p = p[p.linha.notna()]
    dense = p.groupby(["linha", "cx", "cy"]).size()
    dense = dense[dense >= 3]
    cells = set(dense.index)
    label = {}
    for c in sorted(cells):
        if c in label:
            continue
        stack, comp = [c], []
        label[c] = None
        while stack:
            cur = stack.pop()
            comp.append(cur)
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cur[0], cur[1] + dx, cur[2] + dy)
                    if nb in cells and nb not in label:
                        label[nb] = None
                        stack.append(nb)
        root = min(comp)
        for m in comp:
            label[m] = (root[1], root[2], len(comp), int(sum(dense[x] for x in comp)))
    got = {(r.linha, r.cell_x, r.cell_y): (r.component_x, r.component_y, r.component_cells, r.component_reports)
           for r in S.route_corridor_components(spark, sf001).collect()}
    assert got == label


def test_distributed_components_match_union_find(spark):
    # a made-up set of cells: a long diagonal, a ring with a hole and isolated cells
    cells = [(i, i) for i in range(40)] + [(100 + x, y) for x in range(5) for y in range(5) if (x, y) != (2, 2)] + [(200, 0), (202, 0)]
    df = spark.createDataFrame([(0, x, y) for x, y in cells], "g int, cell_x long, cell_y long")
    got = {(r.cell_x, r.cell_y): (r.component_x, r.component_y) for r in grid.connected_cells(df, ["g"]).collect()}
    want = dict(zip(cells, cellgraph.component_labels([c[0] for c in cells], [c[1] for c in cells])))
    assert got == want


def test_stop_sites_and_route_shapes_run(spark, sf001):
    sites = S.stop_site_clusters(spark, sf001).collect()
    assert sites and all(s.reports >= 5 for s in sites)
    shapes = S.route_shape_by_line(spark, sf001).toPandas()
    assert len(shapes) > 0
    for _, path in shapes.groupby(["linha", "component_x", "component_y", "part"]):
        path = path.sort_values("seq")
        assert list(path.seq) == list(range(len(path)))
        steps = np.maximum(np.abs(np.diff(path.cell_x)), np.abs(np.diff(path.cell_y)))
        assert (steps == 1).all()


def test_route_shapes_are_whole():
    ring = {(x, y) for x in range(12) for y in range(9) if x in (0, 11) or y in (0, 8)}
    branched = {(x, 0) for x in range(20)} | {(7, y) for y in range(6)}
    for cells in (ring, branched, {(3, 3)}, {(0, 0), (1, 1)}):
        paths = cellgraph.covering_paths(cells)
        assert set().union(*paths) == cells
        assert all(max(abs(a - c), abs(b - d)) == 1 for path in paths for (a, b), (c, d) in zip(path, path[1:]))
    drawn = {frozenset(step) for path in cellgraph.covering_paths(ring) for step in zip(path, path[1:])}
    ends = [c for c in ring if sum(c in step for step in drawn) < 2]
    assert not ends  # the loop is closed


def test_route_shapes_hold_every_corridor(spark):
    t = dt.datetime(2024, 5, 1, 8)
    # made-up reports of one line in two places far from each other
    points = [(-43.2 + 0.005 * k, -22.9) for k in range(8)] + [(-43.6 + 0.005 * k, -22.7) for k in range(3)]
    rows = [(i, "A00001", "232", 10.0, t, lon, lat, t.date()) for i, (lon, lat) in enumerate(points * 3)]
    df = spark.createDataFrame(rows, POSITIONS_SCHEMA)
    shapes = grid.route_shapes(df).toPandas()
    cells = {(r.cell_x, r.cell_y) for r in grid.grid_support(df, 500.0).collect()}
    assert set(zip(shapes.cell_x, shapes.cell_y)) == cells
    assert len(shapes.groupby(["component_x", "component_y"])) >= 2


def test_stop_sites_match_a_flood_fill(spark, sf001):
    p = _cells_pdf(sf001, cell=100.0)
    p = p[(p.velocidade == 0) & (p.latitude.abs() <= 90) & (p.longitude.abs() <= 180)]
    counts = p.groupby(["cx", "cy"]).size()
    dense = set(counts[counts >= 5].index)
    label = {}
    for c in sorted(dense):
        if c in label:
            continue
        stack, comp = [c], []
        label[c] = c
        while stack:
            cur = stack.pop()
            comp.append(cur)
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cur[0] + dx, cur[1] + dy)
                    if nb in dense and nb not in label:
                        label[nb] = c
                        stack.append(nb)
    p = p[[c in dense for c in zip(p.cx, p.cy)]]
    p["site"] = [label[c] for c in zip(p.cx, p.cy)]
    want = {s: (g.groupby(["cx", "cy"]).ngroups, len(g), g.ordem.nunique()) for s, g in p.groupby("site")}
    got = {(r.site_x, r.site_y): (r.cells, r.reports, r.vehicles) for r in S.stop_site_clusters(spark, sf001).collect()}
    assert got == want
