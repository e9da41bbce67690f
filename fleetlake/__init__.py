"""fleetlake: Spark jobs for a city bus fleet's GPS position reports.

Sub-packages:

* ``sources``   -- readers and writers: the raw JSON feed, the positions table, the
  Parquet lake, municipal boundaries and JDBC databases.
* ``functions`` -- column expressions (feed field parsing, time conversion, geodesy).
* ``operators`` -- DataFrame -> DataFrame transformations (filters, profiles,
  trajectories, grids, point-in-polygon, connected components).
* ``plans``     -- end-to-end jobs over a folder of tables: ingestion, table
  maintenance, exploration reports, spatial reports and prediction.
* ``streaming`` -- Structured Streaming jobs that load feed files as they land.
"""

__version__ = "0.1.0"
