"""Exploration reports over a folder of tables (``<tables_dir>/<name>.parquet``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. The ``*_SQL`` constants
state the same result in plain SQL over views named after the tables; the tests run them
on DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import dedupe, filters, profile, sampling
from fleetlake.schema import ALLOWED_LINES, PERIOD_END, PERIOD_START
from fleetlake.sources import lake, tables

ALLOWED_SQL_LIST = ", ".join(f"'{code}'" for code in ALLOWED_LINES)


def positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_positions(spark, tables.table_path(tables_dir, "positions"))


def lake_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.read_lake(spark, tables.table_path(tables_dir, "lake_positions"))


DISTINCT_LINES_SQL = "SELECT DISTINCT linha FROM positions"


def distinct_lines(spark, tables_dir):
    return profile.distinct_lines(positions(spark, tables_dir))


COUNT_BY_LINE_SQL = """
SELECT linha, COUNT(*) AS total_registros FROM positions
GROUP BY linha ORDER BY total_registros DESC
"""


def count_by_line(spark, tables_dir):
    return profile.count_by_line(positions(spark, tables_dir))


TIME_EXTENT_SQL = "SELECT MIN(datahora) AS primeira_data, MAX(datahora) AS ultima_data FROM positions"


def time_extent(spark, tables_dir):
    return profile.time_extent(positions(spark, tables_dir))


SPEED_STATS_SQL = """
SELECT MIN(velocidade) AS velocidade_minima, MAX(velocidade) AS velocidade_maxima,
       AVG(velocidade) AS velocidade_media FROM positions
"""


def speed_stats(spark, tables_dir):
    return profile.speed_stats(positions(spark, tables_dir))


def random_sample(spark, tables_dir, n: int = 10, seed: int | None = None):
    return sampling.random_sample(positions(spark, tables_dir), n, seed)


COUNT_BY_VEHICLE_SQL = """
SELECT ordem, COUNT(*) AS total_por_onibus FROM positions
GROUP BY ordem ORDER BY total_por_onibus DESC
"""


def count_by_vehicle(spark, tables_dir):
    return profile.count_by_vehicle(positions(spark, tables_dir))


SPEED_OUTLIERS_SQL = """
SELECT * FROM positions WHERE velocidade < 0 OR velocidade > 120 OR isnan(velocidade)
"""


def speed_outliers(spark, tables_dir):
    return filters.speed_outliers(positions(spark, tables_dir))


REMOVE_SPEED_OUTLIERS_SQL = """
SELECT * FROM positions
WHERE NOT coalesce(velocidade < 0 OR velocidade > 120 OR isnan(velocidade), false)
"""


def remove_speed_outliers(spark, tables_dir):
    return filters.remove_speed_outliers(positions(spark, tables_dir))


COUNT_STOPPED_SQL = "SELECT COUNT(*) FILTER (WHERE velocidade = 0) AS total_parados FROM positions"


def count_stopped(spark, tables_dir):
    return profile.count_stopped(positions(spark, tables_dir))


LINE_SAMPLE_SQL = "SELECT * FROM positions WHERE linha = '232' ORDER BY id LIMIT 1000"


def line_sample(spark, tables_dir, line: str = "232", n: int = 1000):
    return sampling.line_sample(positions(spark, tables_dir), line, n)


EXTRACT_COORDINATES_SQL = """
SELECT id, ordem, linha, velocidade, datahora, longitude, latitude
FROM positions ORDER BY id LIMIT 1000
"""


def extract_coordinates(spark, tables_dir, n: int = 1000):
    return sampling.extract_coordinates(positions(spark, tables_dir), n)


COUNT_BY_DAY_SQL = """
SELECT CAST(datahora AS DATE) AS dia, COUNT(*) AS total FROM positions GROUP BY 1 ORDER BY 1
"""


def count_by_day(spark, tables_dir):
    return profile.count_by_day(positions(spark, tables_dir))


COUNT_BY_HOUR_SQL = """
SELECT CAST(hour(datahora) AS INTEGER) AS hora, COUNT(*) AS total FROM positions GROUP BY 1 ORDER BY 1
"""


def count_by_hour(spark, tables_dir):
    return profile.count_by_hour(positions(spark, tables_dir))


TOP_LINES_SQL = """
SELECT linha, COUNT(*) AS total FROM positions GROUP BY linha
ORDER BY total DESC, linha ASC NULLS LAST LIMIT 10
"""


def top_lines(spark, tables_dir, k: int = 10):
    return profile.top_lines(positions(spark, tables_dir), k)


COUNT_BY_LINE_DAY_SQL = "SELECT linha, dia, COUNT(*) AS total FROM positions GROUP BY linha, dia"


def count_by_line_day(spark, tables_dir):
    return profile.count_by_line_day(positions(spark, tables_dir))


KEEP_ALLOWED_LINES_SQL = f"SELECT * FROM positions WHERE linha IN ({ALLOWED_SQL_LIST})"


def keep_allowed_lines(spark, tables_dir):
    return filters.keep_lines(positions(spark, tables_dir))


DAY_OCCUPANCY_SQL = """
SELECT CAST(d AS DATE) AS dia,
       (SELECT COUNT(*) FROM positions_target t
         WHERE t.datahora >= d AND t.datahora < d + INTERVAL 1 DAY) AS total
FROM generate_series(TIMESTAMP '2024-04-25', TIMESTAMP '2024-05-11', INTERVAL 1 DAY) g(d)
ORDER BY 1
"""


def day_occupancy(spark, tables_dir, start: dt.date = PERIOD_START, end: dt.date = PERIOD_END):
    target = tables.read_positions(spark, tables.table_path(tables_dir, "positions_target"))
    return profile.day_occupancy(spark, target, start, end)


HOURLY_PROFILE_BY_RANGE_SQL = f"""
SELECT CAST(hour(datahora) AS INTEGER) AS hora, COUNT(*) AS total FROM positions
WHERE datahora >= TIMESTAMP '2024-05-07 00:00:00' AND datahora < TIMESTAMP '2024-05-08 00:00:00'
  AND linha IN ({ALLOWED_SQL_LIST})
GROUP BY 1 ORDER BY 1
"""


def hourly_profile_by_range(
    spark,
    tables_dir,
    start: dt.datetime = dt.datetime(2024, 5, 7),
    end: dt.datetime = dt.datetime(2024, 5, 8),
):
    """Reports per hour of the allow-listed lines in ``[start, end)``; reads only the
    ``dia`` partitions of the range."""
    rows = filters.filter_time_range(positions(spark, tables_dir), start, end)
    return profile.hourly_counts(filters.keep_lines(rows))


SPEED_HISTOGRAM_SQL = """
SELECT CAST(floor(velocidade / 10) * 10 AS BIGINT) AS bin_start, COUNT(*) AS reports
FROM positions WHERE velocidade IS NOT NULL AND NOT isnan(velocidade) GROUP BY 1
"""


def speed_histogram(spark, tables_dir, width: int = 10):
    return profile.speed_histogram(positions(spark, tables_dir), width)


LINE_HOUR_PROFILE_SQL = """
SELECT linha, CAST(hour(datahora) AS INTEGER) AS hora, COUNT(*) AS reports,
       COUNT(DISTINCT ordem) AS vehicles,
       AVG(velocidade) FILTER (WHERE velocidade BETWEEN 0 AND 120 AND NOT isnan(velocidade)) AS mean_speed
FROM positions GROUP BY 1, 2
"""


def line_hour_profile(spark, tables_dir):
    return profile.line_hour_profile(positions(spark, tables_dir))


DATA_QUALITY_BY_DAY_SQL = """
WITH g AS (
  SELECT dia, ordem, linha, velocidade, datahora, longitude, latitude, COUNT(*) AS n
  FROM positions GROUP BY ALL)
SELECT dia, SUM(n)::BIGINT AS total,
  COALESCE(SUM(n) FILTER (WHERE linha IS NULL), 0)::BIGINT AS null_line,
  COALESCE(SUM(n) FILTER (WHERE longitude IS NULL OR latitude IS NULL OR isnan(longitude) OR isnan(latitude)), 0)::BIGINT AS no_point,
  COALESCE(SUM(n) FILTER (WHERE isfinite(longitude) AND isfinite(latitude)
                   AND (abs(latitude) > 90 OR abs(longitude) > 180)), 0)::BIGINT AS bad_point,
  COALESCE(SUM(n) FILTER (WHERE velocidade < 0 OR velocidade > 120 OR isnan(velocidade)), 0)::BIGINT AS speed_outliers,
  COALESCE(SUM(n) FILTER (WHERE velocidade IS NULL), 0)::BIGINT AS null_speed,
  COALESCE(SUM(n) FILTER (WHERE velocidade = 0), 0)::BIGINT AS stopped,
  SUM(n - 1)::BIGINT AS repeated
FROM g GROUP BY dia
"""


def data_quality_by_day(spark, tables_dir):
    return profile.data_quality_by_day(positions(spark, tables_dir))


APPROX_DISTINCT_VEHICLES_BY_LINE_DAY_SQL = """
SELECT linha, dia, COUNT(DISTINCT ordem) AS vehicles FROM positions GROUP BY linha, dia
"""


def approx_distinct_vehicles_by_line_day(spark, tables_dir):
    return profile.approx_distinct_vehicles(positions(spark, tables_dir))


def approx_speed_quantiles_by_line(spark, tables_dir):
    return profile.approx_speed_quantiles(positions(spark, tables_dir))


DEDUPLICATE_RELOADED_ROWS_SQL = """
SELECT * FROM positions p
WHERE NOT EXISTS (
  SELECT 1 FROM positions q
  WHERE q.id < p.id AND q.ordem IS NOT DISTINCT FROM p.ordem AND q.linha IS NOT DISTINCT FROM p.linha
    AND q.velocidade IS NOT DISTINCT FROM p.velocidade AND q.datahora = p.datahora
    AND q.longitude IS NOT DISTINCT FROM p.longitude AND q.latitude IS NOT DISTINCT FROM p.latitude)
"""


def deduplicated_rows(spark, tables_dir):
    """The rows ``deduplicate_reloaded_rows`` keeps, without rewriting anything."""
    return dedupe.deduplicate(positions(spark, tables_dir))


DUPLICATE_REPORTS_SQL = """
SELECT MIN(id) AS first_id, COUNT(*) AS copies, ordem, linha, datahora FROM positions
GROUP BY dia, ordem, linha, velocidade, datahora, longitude, latitude HAVING COUNT(*) >= 2
"""


def duplicate_reports(spark, tables_dir):
    return dedupe.duplicate_reports(positions(spark, tables_dir))


FLEET_DAILY_ACTIVITY_SQL = """
SELECT dia, COUNT(*) AS reports, COUNT(DISTINCT ordem) AS vehicles, COUNT(DISTINCT linha) AS lines,
       COUNT(*) FILTER (WHERE velocidade = 0) / COUNT(*) AS stopped_share
FROM positions GROUP BY dia
"""


def fleet_daily_activity(spark, tables_dir):
    return profile.fleet_daily_activity(positions(spark, tables_dir))


# Lake reports: the notebook's day view of the lake.

LAKE_DAY = "2024-05-07"

READ_LAKE_DAY_SQL = "SELECT * FROM lake_positions WHERE contains(source_file, '2024-05-07')"


def read_lake_day(spark, tables_dir, date_text: str = LAKE_DAY):
    return lake.select_files(lake_rows(spark, tables_dir), date_text)


HOURLY_PROFILE_FOR_DAY_SQL = f"""
SELECT CAST(hour(datahora) AS INTEGER) AS hora, COUNT(*) AS total FROM lake_positions
WHERE contains(source_file, '2024-05-07') AND linha IN ({ALLOWED_SQL_LIST})
GROUP BY 1 ORDER BY 1
"""


def hourly_profile_for_day(spark, tables_dir, date_text: str = LAKE_DAY):
    day = lake.select_files(lake_rows(spark, tables_dir), date_text)
    return profile.hourly_counts(filters.keep_lines(day))


LINE_COUNTS_FOR_DAY_SQL = f"""
SELECT linha, COUNT(*) AS total FROM lake_positions
WHERE contains(source_file, '2024-05-07') AND linha IN ({ALLOWED_SQL_LIST})
GROUP BY 1 ORDER BY total DESC
"""


def line_counts_for_day(spark, tables_dir, date_text: str = LAKE_DAY):
    day = filters.keep_lines(lake.select_files(lake_rows(spark, tables_dir), date_text))
    return day.groupBy("linha").agg(F.count("*").alias("total")).orderBy(F.desc("total"))


ALLOWLIST_FILTER_COUNTS_SQL = f"""
SELECT COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE linha IN ({ALLOWED_SQL_LIST})) AS kept_rows
FROM lake_positions WHERE contains(source_file, '2024-05-07')
"""


def allowlist_filter_counts(spark, tables_dir, date_text: str = LAKE_DAY):
    return profile.filter_counts(lake.select_files(lake_rows(spark, tables_dir), date_text))


UNION_LAKE_DAYS_SQL = """
SELECT * FROM lake_positions WHERE contains(source_file, '2024-05-07')
UNION ALL
SELECT * FROM lake_positions WHERE contains(source_file, '2024-05-08')
"""


def union_lake_days(spark, tables_dir, dates: tuple[str, ...] = ("2024-05-07", "2024-05-08")):
    rows = lake_rows(spark, tables_dir)
    return lake.union_selections([lake.select_files(rows, d) for d in dates])
