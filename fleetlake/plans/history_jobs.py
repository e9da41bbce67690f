"""Jobs over a folder of tables that build new tables of reports. Each writes to ``out``, by default
a fresh work folder, and returns the table."""

from __future__ import annotations

from fleetlake.plans import fleetsize, history
from fleetlake.plans.exploration import ALLOWED_SQL_LIST, positions
from fleetlake.plans.feed_jobs import feed
from fleetlake.plans.spatial_jobs import ROUTE_CELLS_SQL, with_mercator
from fleetlake.session import new_work_path
from fleetlake.sources import tables

BUILD_CLEAN_POSITIONS_SQL = f"""
WITH firsts AS (
  SELECT * FROM positions
  QUALIFY row_number() OVER (PARTITION BY ordem, linha, velocidade, datahora, longitude, latitude ORDER BY id) = 1),
listed AS (
  SELECT * FROM firsts WHERE linha IN ({ALLOWED_SQL_LIST})
    AND (velocidade IS NULL OR velocidade BETWEEN 0 AND 120 AND NOT isnan(velocidade))),
{with_mercator('listed')}, {ROUTE_CELLS_SQL}
SELECT id, ordem, linha, velocidade, datahora, longitude, latitude, dia
FROM cells JOIN route_cells USING (linha, cell_x, cell_y)
"""


def build_clean_positions(spark, tables_dir, out: str | None = None):
    """The cleaned positions table; what each filter removed is written to ``<out>-report``."""
    out = out or new_work_path(spark, "clean-positions")
    history.build_clean_table(positions(spark, tables_dir), out).write.parquet(f"{out}-report")
    return tables.read_positions(spark, out)


def merge_position_stores(spark, tables_dir, out: str | None = None):
    """One history of the positions table, the migration target, the lake and the raw feed."""
    stores = (positions(spark, tables_dir), *(tables.read_table(spark, tables_dir, name) for name in ("positions_target", "lake_positions")))
    return history.merge_stores(spark, *stores, feed(spark, tables_dir), out or new_work_path(spark, "history"))


def weekly_vehicles_by_line(spark, tables_dir, summaries: str | None = None):
    """Distinct vehicles per line in the seven days up to each day. ``summaries`` names a table of
    daily summaries to bring up to date and use; by default a fresh one is made."""
    summaries = summaries or new_work_path(spark, "vehicle-summaries")
    fleetsize.update_vehicle_summaries(positions(spark, tables_dir), summaries)
    return fleetsize.vehicles_by_line(fleetsize.read_summaries(spark, summaries))
