"""Spatial reports over a folder of tables: points, Mercator grids, boundaries,
grid filters and corridors. ``*_SQL`` constants state the results in plain SQL."""

from __future__ import annotations

from fleetlake.operators import boundaries as B
from fleetlake.operators import grid, routes, spatial
from fleetlake.plans.exploration import positions
from fleetlake.session import materialize, new_work_path
from fleetlake.sources import bymap, tables

CITY = "Porto Celeste"

_MERC = """
  CASE WHEN isfinite(longitude) AND isfinite(latitude) AND abs(latitude) < 90
       THEN 6378137 * radians(longitude) END AS x,
  CASE WHEN isfinite(longitude) AND isfinite(latitude) AND abs(latitude) < 90
       THEN 6378137 * asinh(tan(radians(latitude))) END AS y"""


def with_mercator(table: str) -> str:
    """SQL of ``merc`` (a table with x and y) and ``cells`` (its located rows with their cells)."""
    return f"""
  merc AS (SELECT *, {_MERC} FROM {table}),
  cells AS (SELECT *, CAST(floor(x / 500) AS BIGINT) AS cell_x, CAST(floor(y / 500) AS BIGINT) AS cell_y
            FROM merc WHERE x IS NOT NULL AND y IS NOT NULL)"""


_CELLS = with_mercator("positions")

# The cells of each line's route, from ``cells``.
ROUTE_CELLS_SQL = """
  counts AS (SELECT linha, cell_x, cell_y, COUNT(*) AS n FROM cells
             WHERE linha IS NOT NULL AND abs(longitude) <= 180 AND NOT (longitude = 0 AND latitude = 0) GROUP BY 1, 2, 3),
  route_cells AS (SELECT linha, cell_x, cell_y FROM counts
                  QUALIFY n >= greatest(3, 0.0001 * SUM(n) OVER (PARTITION BY linha)))"""


def municipalities(spark, tables_dir):
    return tables.read_table(spark, tables_dir, "municipalities")


GEOREFERENCE_POSITIONS_SQL = """
SELECT *, CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL
               THEN struct_pack(x := longitude, y := latitude, srid := 4326) END AS geom
FROM positions
"""


def georeference_positions(spark, tables_dir):
    return spatial.georeference(positions(spark, tables_dir))


PROJECT_POSITIONS_MERCATOR_SQL = f"SELECT id, {_MERC} FROM positions"


def project_positions_mercator(spark, tables_dir):
    return spatial.project_positions(positions(spark, tables_dir))


DENSITY_MAP_SQL = f"WITH {_CELLS} SELECT cell_x, cell_y, COUNT(*) AS total FROM cells GROUP BY 1, 2"


def density_map(spark, tables_dir, cell: float = 500.0):
    return spatial.density_map(positions(spark, tables_dir), cell)


STOPPED_DENSITY_MAP_SQL = (
    f"WITH {_CELLS} SELECT cell_x, cell_y, COUNT(*) AS total FROM cells WHERE velocidade = 0 GROUP BY 1, 2"
)


def stopped_density_map(spark, tables_dir, cell: float = 500.0):
    return spatial.stopped_density_map(positions(spark, tables_dir), cell)


GRID_SUPPORT_SQL = f"""
WITH {_CELLS}
SELECT linha, cell_x, cell_y, COUNT(*) AS reports, COUNT(DISTINCT ordem) AS vehicles
FROM cells GROUP BY 1, 2, 3
"""


def grid_support(spark, tables_dir, cell: float = 500.0):
    return spatial.grid_support(positions(spark, tables_dir), cell)


GRID_OUTLIER_FILTER_SQL = f"""
WITH {_CELLS},
  dense AS (SELECT linha, cell_x, cell_y FROM cells GROUP BY 1, 2, 3 HAVING COUNT(*) >= 3)
SELECT id, ordem, c.linha, velocidade, datahora, longitude, latitude, dia FROM cells c
WHERE EXISTS (SELECT 1 FROM dense d WHERE d.linha IS NOT DISTINCT FROM c.linha
                AND d.cell_x = c.cell_x AND d.cell_y = c.cell_y)
"""


def grid_outlier_filter(spark, tables_dir, cell: float = 500.0, min_count: int = 3):
    return spatial.grid_outlier_filter(positions(spark, tables_dir), cell, min_count)


CELL_SPEED_PROFILE_SQL = f"""
WITH {_CELLS}
SELECT cell_x, cell_y, CAST(hour(datahora) AS INTEGER) AS hora, COUNT(*) AS reports,
       COUNT(DISTINCT ordem) AS vehicles,
       AVG(velocidade) FILTER (WHERE velocidade BETWEEN 0 AND 120 AND NOT isnan(velocidade)) AS mean_speed
FROM cells GROUP BY 1, 2, 3
"""


def cell_speed_profile(spark, tables_dir, cell: float = 500.0):
    return spatial.cell_speed_profile(positions(spark, tables_dir), cell)


BOUNDARY_OUTLINE_SQL = """
WITH p AS (SELECT CD_MUN, NM_MUN, geometry, generate_subscripts(geometry, 1) AS pi FROM municipalities),
     r AS (SELECT CD_MUN, NM_MUN, geometry, pi, generate_subscripts(geometry[pi], 1) AS ri FROM p),
     v AS (SELECT CD_MUN, NM_MUN, geometry, pi, ri, generate_subscripts(geometry[pi][ri], 1) AS vi FROM r)
SELECT CD_MUN, NM_MUN, CAST(pi - 1 AS INTEGER) AS part, CAST(ri - 1 AS INTEGER) AS ring,
       CAST(vi - 1 AS INTEGER) AS seq, geometry[pi][ri][vi].x AS x, geometry[pi][ri][vi].y AS y
FROM v
"""


def boundary_outline(spark, tables_dir):
    return B.boundary_outline(municipalities(spark, tables_dir))


SELECT_BOUNDARY_SQL = """
SELECT CD_MUN, NM_MUN,
  list_transform(geometry, lambda p: list_transform(p, lambda r: list_transform(r, lambda v: struct_pack(
    x := 6378137 * radians(v.x), y := 6378137 * asinh(tan(radians(v.y))))))) AS geometry
FROM municipalities WHERE NM_MUN = 'Porto Celeste'
"""


def select_boundary(spark, tables_dir, name: str = CITY):
    return B.select_boundary(municipalities(spark, tables_dir), name)


def positions_by_municipality(spark, tables_dir):
    return B.positions_by_municipality(positions(spark, tables_dir), municipalities(spark, tables_dir))


def positions_outside_city(spark, tables_dir, city: str = CITY):
    return B.positions_outside(positions(spark, tables_dir), municipalities(spark, tables_dir), city)


def route_core_filter(spark, tables_dir, cell: float = 500.0, k: int = 5):
    return grid.route_core(positions(spark, tables_dir), cell, k)


def route_corridor_components(spark, tables_dir, cell: float = 500.0, min_count: int = 3):
    return grid.corridor_components(positions(spark, tables_dir), cell, min_count)


def stop_site_clusters(spark, tables_dir, cell: float = 100.0, min_reports: int = 5):
    return grid.stop_sites(positions(spark, tables_dir), cell, min_reports)


def route_shape_by_line(spark, tables_dir, cell: float = 500.0, min_count: int = 3):
    return grid.route_shapes(positions(spark, tables_dir), cell, min_count)


LINE_MATCH_BY_VEHICLE_DAY_SQL = f"""
WITH {_CELLS}, {ROUTE_CELLS_SQL},
r AS (SELECT ordem, dia, linha, cell_x, cell_y FROM cells WHERE ordem IS NOT NULL),
texts AS (SELECT ordem, dia, linha, COUNT(*) AS n FROM r GROUP BY 1, 2, 3),
days AS (SELECT ordem, dia, SUM(n)::BIGINT AS reports,
                (list(linha ORDER BY n DESC, linha) FILTER (WHERE linha IS NOT NULL))[1] AS reported_line
         FROM texts GROUP BY 1, 2),
votes AS (SELECT ordem, dia, c.linha, COUNT(*) AS fit FROM r JOIN route_cells c USING (cell_x, cell_y) GROUP BY 1, 2, 3),
best AS (SELECT ordem, dia, v.linha AS best_line, fit AS best_fit FROM votes v JOIN days USING (ordem, dia)
         QUALIFY row_number() OVER (PARTITION BY ordem, dia
                   ORDER BY fit DESC, coalesce(v.linha = reported_line, false) DESC, v.linha) = 1)
SELECT d.ordem, d.dia, reports, reported_line, coalesce(v.fit, 0) AS reported_fit, best_line, coalesce(best_fit, 0) AS best_fit
FROM days d LEFT JOIN votes v ON d.ordem = v.ordem AND d.dia = v.dia AND d.reported_line = v.linha
LEFT JOIN best b ON d.ordem = b.ordem AND d.dia = b.dia
"""


def line_match_by_vehicle_day(spark, tables_dir, cell: float = 500.0):
    rows = positions(spark, tables_dir)
    return routes.match_lines(rows, materialize(grid.route_cells(rows, cell), "routes"), cell)


MAP_TILE_COUNTS_SQL = f"""
WITH m AS (SELECT {_MERC} FROM positions), h AS (SELECT pi() * 6378137 AS h),
t AS (SELECT z AS zoom, CAST(floor((x + h) / (2 * h) * pow(2, z)) AS BIGINT) AS tile_x,
             CAST(floor((h - y) / (2 * h) * pow(2, z)) AS BIGINT) AS tile_y
      FROM m, h, generate_series(0, 16) g(z) WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT CAST(zoom AS INTEGER) AS zoom, tile_x, tile_y, COUNT(*) AS reports FROM t
WHERE tile_x BETWEEN 0 AND pow(2, zoom) - 1 AND tile_y BETWEEN 0 AND pow(2, zoom) - 1 GROUP BY ALL
"""


def map_tile_counts(spark, tables_dir, levels: int = 16):
    return spatial.map_tile_counts(positions(spark, tables_dir), levels)


REPORTS_IN_MAP_WINDOW_SQL = """
SELECT * FROM positions WHERE longitude BETWEEN -43.45 AND -43.40 AND latitude BETWEEN -22.92 AND -22.88
"""


def reports_in_map_window(
    spark, tables_dir, west: float = -43.45, east: float = -43.40, south: float = -22.92, north: float = -22.88, copy: str | None = None
):
    """The reports of a window, from a copy stored by place (written first, unless ``copy`` names one)."""
    if copy is None:
        copy = new_work_path(spark, "positions-by-place")
        bymap.write_by_place(positions(spark, tables_dir), copy)
    return bymap.read_window(spark, copy, west, east, south, north)


def line_paths(spark, tables_dir, cell: float = 500.0):
    return materialize(routes.line_paths(positions(spark, tables_dir), cell), "paths")


def route_progress(spark, tables_dir, cell: float = 500.0):
    return routes.route_progress(positions(spark, tables_dir), line_paths(spark, tables_dir, cell))


def waiting_time_by_line_hour(spark, tables_dir, cell: float = 500.0):
    paths = line_paths(spark, tables_dir, cell)
    return routes.waiting_times(routes.route_progress(positions(spark, tables_dir), paths), paths)
