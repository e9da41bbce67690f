"""Vehicle trajectory reports over a folder of tables. ``*_SQL`` constants state the
results with plain SQL windows, the way a single machine would compute them."""

from __future__ import annotations

from fleetlake.operators import encounters, linecodes, trajectory
from fleetlake.plans.exploration import positions


def _hav(lon1, lat1, lon2, lat2, radius):
    return (
        f"2 * {radius} * asin(sqrt(least(1.0, pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))"
    )


_VALID = "(isfinite(longitude) AND isfinite(latitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180)"

LINE_FEATURES_SQL = """
SELECT id, ordem, datahora, CAST(hour(datahora) AS INTEGER) AS hora, CAST(isodow(datahora) AS INTEGER) AS weekday,
  longitude, latitude, velocidade,
  CASE WHEN ordem IS NOT NULL THEN lag(longitude) OVER w END AS prev_longitude,
  CASE WHEN ordem IS NOT NULL THEN lag(latitude) OVER w END AS prev_latitude,
  CASE WHEN ordem IS NOT NULL THEN lag(velocidade) OVER w END AS prev_velocidade,
  CASE WHEN ordem IS NOT NULL THEN (epoch_ms(datahora) - epoch_ms(lag(datahora) OVER w)) / 1000.0 END AS gap_seconds
FROM positions WHERE linha = '232'
WINDOW w AS (PARTITION BY ordem ORDER BY datahora, id)
"""


def line_features(spark, tables_dir, line: str = "232"):
    return trajectory.line_features(positions(spark, tables_dir), line)


VEHICLE_DAY_SUMMARY_SQL = f"""
WITH r AS (SELECT * FROM positions WHERE ordem IS NOT NULL),
v AS (SELECT ordem, dia, longitude, latitude,
             lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
      FROM r WHERE {_VALID} WINDOW w AS (PARTITION BY ordem, dia ORDER BY datahora, id)),
d AS (SELECT ordem, dia, SUM({_hav('plon', 'plat', 'longitude', 'latitude', 6371.0)}) AS km
      FROM v WHERE plon IS NOT NULL GROUP BY 1, 2)
SELECT r.ordem, r.dia, COUNT(*) AS reports, MIN(datahora) AS first_report, MAX(datahora) AS last_report,
  COUNT(*) FILTER (WHERE velocidade = 0) AS stopped,
  AVG(velocidade) FILTER (WHERE velocidade BETWEEN 0 AND 120 AND NOT isnan(velocidade)) AS mean_speed,
  COALESCE(ANY_VALUE(d.km), 0.0) AS distance_km
FROM r LEFT JOIN d USING (ordem, dia) GROUP BY r.ordem, r.dia
"""


def vehicle_day_summary(spark, tables_dir):
    return trajectory.vehicle_day_summary(positions(spark, tables_dir))


JUMP_OUTLIERS_SQL = f"""
WITH v AS (
  SELECT id, ordem, datahora, longitude, latitude,
         lag(id) OVER w AS prev_id, lag(datahora) OVER w AS pt,
         lag(longitude) OVER w AS plon, lag(latitude) OVER w AS plat
  FROM positions WHERE ordem IS NOT NULL AND {_VALID}
  WINDOW w AS (PARTITION BY ordem ORDER BY datahora, id)),
j AS (
  SELECT id, ordem, datahora, prev_id, {_hav('plon', 'plat', 'longitude', 'latitude', 6371000.0)} AS distance_m,
         (epoch_ms(datahora) - epoch_ms(pt)) / 1000.0 AS gap_seconds
  FROM v WHERE prev_id IS NOT NULL)
SELECT *, distance_m / gap_seconds * 3.6 AS implied_kmh FROM j
WHERE gap_seconds > 0 AND distance_m / gap_seconds * 3.6 > 120
"""


def jump_outliers(spark, tables_dir, max_kmh: float = 120.0):
    return trajectory.jump_outliers(positions(spark, tables_dir), max_kmh)


VEHICLE_REPORT_GAPS_SQL = """
WITH v AS (SELECT ordem, datahora, lag(datahora) OVER (PARTITION BY ordem ORDER BY datahora, id) AS pt
           FROM positions WHERE ordem IS NOT NULL)
SELECT ordem, pt AS gap_start, datahora AS gap_end, (epoch_ms(datahora) - epoch_ms(pt)) / 60000.0 AS gap_minutes
FROM v WHERE epoch_ms(datahora) - epoch_ms(pt) > 30 * 60000
"""


def vehicle_report_gaps(spark, tables_dir, minutes: float = 30.0):
    return trajectory.report_gaps(positions(spark, tables_dir), minutes)


TRIP_SEGMENTS_SQL = f"""
WITH s AS (
  SELECT *, CASE WHEN lag(datahora) OVER w IS NULL
                   OR epoch_ms(datahora) - epoch_ms(lag(datahora) OVER w) > 30 * 60000 THEN 1 ELSE 0 END AS st
  FROM positions WHERE ordem IS NOT NULL WINDOW w AS (PARTITION BY ordem ORDER BY datahora, id)),
t AS (SELECT *, SUM(st) OVER (PARTITION BY ordem ORDER BY datahora, id ROWS UNBOUNDED PRECEDING) AS trip FROM s),
v AS (SELECT ordem, trip, longitude, latitude, lag(longitude) OVER w2 AS plon, lag(latitude) OVER w2 AS plat
      FROM t WHERE {_VALID} WINDOW w2 AS (PARTITION BY ordem, trip ORDER BY datahora, id)),
d AS (SELECT ordem, trip, SUM({_hav('plon', 'plat', 'longitude', 'latitude', 6371.0)}) AS km
      FROM v WHERE plon IS NOT NULL GROUP BY 1, 2)
SELECT t.ordem, MIN(datahora) AS trip_start, MAX(datahora) AS trip_end, COUNT(*) AS reports,
       COALESCE(ANY_VALUE(d.km), 0.0) AS distance_km
FROM t LEFT JOIN d USING (ordem, trip) GROUP BY t.ordem, t.trip
"""


def trip_segments(spark, tables_dir, minutes: float = 30.0):
    return trajectory.trip_segments(positions(spark, tables_dir), minutes)


LATEST_VEHICLE_POSITION_SQL = """
SELECT ordem, id, linha, velocidade, datahora, longitude, latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY ordem ORDER BY datahora DESC, id DESC) AS rn
  FROM positions WHERE ordem IS NOT NULL) WHERE rn = 1
"""


def latest_vehicle_position(spark, tables_dir):
    return trajectory.latest_position(positions(spark, tables_dir))


VEHICLE_LINE_CHANGES_SQL = """
SELECT ordem, dia, list_sort(list(DISTINCT linha) FILTER (WHERE linha IS NOT NULL)) AS lines, COUNT(*) AS reports
FROM positions WHERE ordem IS NOT NULL GROUP BY ordem, dia
HAVING COUNT(DISTINCT linha) >= 2
"""


def vehicle_line_changes(spark, tables_dir):
    return trajectory.line_changes(positions(spark, tables_dir))


_CODE = "nullif(translate(split_part(ltrim(linha, ' '), ' ', 1), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"

REPAIR_LINE_CODES_SQL = f"""
WITH own AS (SELECT id, ordem, linha, datahora, {_CODE} AS own FROM positions),
near AS (
  SELECT *, last_value(CASE WHEN own IS NOT NULL THEN struct_pack(c := own, t := datahora) END IGNORE NULLS)
              OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p,
            first_value(CASE WHEN own IS NOT NULL THEN struct_pack(c := own, t := datahora) END IGNORE NULLS)
              OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS f
  FROM own WINDOW w AS (PARTITION BY ordem ORDER BY datahora, id)),
judged AS (
  SELECT *, ordem IS NOT NULL AND p.c = f.c AND datahora - p.t <= INTERVAL 30 MINUTE AND f.t - datahora <= INTERVAL 30 MINUTE AS agreed
  FROM near)
SELECT id, linha, CASE WHEN own IS NOT NULL THEN own WHEN agreed THEN p.c END AS code,
       CASE WHEN own IS NOT NULL THEN 'reported' WHEN agreed THEN 'inferred' END AS source
FROM judged
"""


def repair_line_codes(spark, tables_dir, minutes: float = 30.0):
    return linecodes.repair_line_codes(positions(spark, tables_dir), minutes)


BUS_BUNCHING_SQL = f"""
WITH p AS (
  SELECT id, ordem, linha, datahora, longitude, latitude,
         6378137 * radians(longitude) AS x, 6378137 * asinh(tan(radians(latitude))) AS y
  FROM positions
  WHERE ordem IS NOT NULL AND isfinite(longitude) AND isfinite(latitude) AND abs(latitude) < 90
    AND NOT (longitude = 0 AND latitude = 0)),
m AS (
  SELECT *, x - lag(x) OVER w AS mx, y - lag(y) OVER w AS my, lag(datahora) OVER w AS last_time
  FROM p WINDOW w AS (PARTITION BY ordem ORDER BY datahora, id)),
r AS (SELECT * FROM m WHERE datahora - last_time <= INTERVAL 30 MINUTE AND linha IS NOT NULL)
SELECT a.linha, CAST(a.datahora AS DATE) AS dia, a.ordem AS vehicle_a, b.ordem AS vehicle_b,
       COUNT(*) AS meetings, MIN(a.datahora) AS first_time, MAX(a.datahora) AS last_time
FROM r a JOIN r b ON a.linha = b.linha AND a.ordem < b.ordem
  AND b.datahora BETWEEN a.datahora - INTERVAL 2 MINUTE AND a.datahora + INTERVAL 2 MINUTE
  AND a.mx * b.mx + a.my * b.my > 0
  AND {_hav('a.longitude', 'a.latitude', 'b.longitude', 'b.latitude', 6371000.0)} <= 500
GROUP BY 1, 2, 3, 4
"""


def bus_bunching(spark, tables_dir, metres: float = 500.0, minutes: float = 2.0):
    return encounters.bunched_vehicles(positions(spark, tables_dir), metres, minutes)
