"""Vehicles and reports against the routes of the lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.geo import boxes, globe_axes, haversine
from fleetlake.operators import grid
from fleetlake.operators.sequence import millis_between, previous_values
from fleetlake.operators.spatial import located
from fleetlake.session import materialize, with_once


def match_lines(df: DataFrame, cells: DataFrame, cell: float = 500.0) -> DataFrame:
    """The line whose route each vehicle followed on each day.

    ``cells`` are route cells (``linha, cell_x, cell_y``). A vehicle's reports of a day are counted
    by cell, and each cell votes for every line that passes there. ``reported_line`` is the text the
    vehicle sent most often, ``best_line`` the line with the most votes (ties: the reported one, then
    the smallest); the ``_fit`` columns count the reports on that line's route."""
    rows = located(df.filter(F.col("ordem").isNotNull()), cell)
    texts = rows.groupBy("ordem", "dia", "linha").agg(F.count("*").alias("n"))
    days = texts.groupBy("ordem", "dia").agg(
        F.sum("n").alias("reports"),
        F.min(F.when(F.col("linha").isNotNull(), F.struct(-F.col("n"), "linha")))["linha"].alias("reported_line"),
    )
    visits = rows.groupBy("ordem", "dia", "cell_x", "cell_y").agg(F.count("*").alias("n"))
    votes = visits.join(cells.select("linha", "cell_x", "cell_y"), ["cell_x", "cell_y"])
    votes = votes.groupBy("ordem", "dia", "linha").agg(F.sum("n").alias("fit"))
    judged = days.join(votes, ["ordem", "dia"], "left").withColumn("own", F.coalesce(F.col("linha") == F.col("reported_line"), F.lit(False)))
    best = F.min(F.when(F.col("linha").isNotNull(), F.struct(-F.col("fit"), ~F.col("own"), "linha")))
    return judged.groupBy("ordem", "dia", "reports", "reported_line").agg(
        F.coalesce(F.max(F.when(F.col("own"), F.col("fit"))), F.lit(0)).alias("reported_fit"),
        best["linha"].alias("best_line"),
        F.coalesce(F.max("fit"), F.lit(0)).alias("best_fit"),
    ).select("ordem", "dia", "reports", "reported_line", "reported_fit", "best_line", "best_fit")


def line_paths(df: DataFrame, cell: float = 500.0) -> DataFrame:
    """Each line's main path as ordered points: ``linha, seq, longitude, latitude, along_m``.

    It is the longest way across the line's busiest corridor. ``along_m`` adds up the distances from
    point to point."""
    shapes = materialize(grid.route_shapes(df, cell), "shapes")
    corridors = shapes.groupBy("linha", "component_x", "component_y").agg(F.sum("reports").alias("n"))
    main = corridors.groupBy("linha").agg(F.min(F.struct(-F.col("n"), "component_x", "component_y")).alias("main"))
    main = main.select("linha", "main.component_x", "main.component_y")
    points = shapes.filter("part = 0").join(main, ["linha", "component_x", "component_y"])
    order = Window.partitionBy("linha").orderBy("seq")  # one row per cell of a path
    lon, lat = (F.lag(c).over(order) for c in ("longitude", "latitude"))
    points = points.withColumn("step", F.when(lon.isNotNull(), haversine(lon, lat, "longitude", "latitude")).otherwise(0.0))
    return points.select("linha", F.col("seq").cast("bigint").alias("seq"), "longitude", "latitude", F.sum("step").over(order).alias("along_m"))


def route_progress(df: DataFrame, paths: DataFrame, metres: float = 1000.0, minutes: float = 30.0) -> DataFrame:
    """Each report's place along its line's path: ``id, ordem, linha, datahora, seq, along_m, off_m,
    direction``.

    A report belongs to the nearest path point within ``metres``; others are left out. ``direction``
    is 1, -1 or 0 as the vehicle went up or down the path, or stayed, since its last placed report on
    the line, if that is at most ``minutes`` old."""
    names, axes = ["box_x", "box_y", "box_z"], ["x", "y", "z"]
    in_boxes = lambda near: dict(zip(names, boxes([F.col(a) for a in axes], [metres + 1] * 3, [metres * 2] * 3, neighbours=near)))
    points = paths.withColumns(dict(zip(axes, globe_axes()))).withColumns(in_boxes(True))
    for name in names:
        points = points.withColumn(name, F.explode(name))
    # The path points around a box are few, whatever the number of reports.
    near = points.groupBy("linha", *names).agg(F.collect_list(F.struct(*axes, "seq", "along_m", "longitude", "latitude")).alias("points"))
    rows = grid.on_route_map(df).select("id", "ordem", "linha", "datahora", "longitude", "latitude")
    rows = rows.withColumns(dict(zip(axes, globe_axes()))).withColumns(in_boxes(False))
    # The straight way through the globe orders points as the way over it does, without trigonometry for each.
    straight = lambda p: sum(((F.col(a) - p[a]) * (F.col(a) - p[a]) for a in axes), F.lit(0.0))
    nearest = F.array_min(F.transform("points", lambda p: F.struct(straight(p).alias("straight"), p["seq"].alias("seq"), p.alias("point"))))
    placed = with_once(rows.join(near, ["linha", *names]), "at", nearest["point"])
    off = haversine("longitude", "latitude", "at.longitude", "at.latitude")
    placed = placed.select("id", "ordem", "linha", "datahora", off.alias("off_m"), "at.seq", "at.along_m").filter(F.col("off_m") <= metres)
    placed = materialize(placed, "progress")
    last = previous_values(placed, ["ordem", "linha"], ["datahora", "id"], {"last": F.struct("datahora", "along_m")})
    recent = millis_between(F.col("last.datahora"), F.col("datahora")) <= int(minutes * 60000)
    way = F.when(recent, F.signum(F.col("along_m") - F.col("last.along_m")).cast("int"))
    return last.select("id", "ordem", "linha", "datahora", "seq", "along_m", "off_m", way.alias("direction"))


def waiting_times(progress: DataFrame, paths: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Passes and mean waiting time at the middle of each line's path, by direction and hour:
    ``linha, direction, hora, passes, wait_minutes``.

    A bus passes between two placed reports on either side of the middle, at most ``minutes`` apart,
    at the time that steady movement gives. Passengers who come at any time meet long gaps more often
    than short ones, so they wait the sum of squared gaps over twice the sum of gaps. The first pass
    of a day has no gap."""
    middle = paths.groupBy("linha").agg((F.max("along_m") / 2).alias("middle"))  # one row per line
    rows = progress.filter(F.col("ordem").isNotNull()).select("id", "ordem", "linha", "datahora", "along_m")
    rows = previous_values(rows, ["ordem", "linha"], ["datahora", "id"], {"last": F.struct("datahora", "along_m")}).join(middle, "linha")
    gap = millis_between(F.col("last.datahora"), F.col("datahora"))
    before, now = F.col("last.along_m") >= F.col("middle"), F.col("along_m") >= F.col("middle")
    rows = rows.filter((gap <= int(minutes * 60000)) & (before != now))
    share = (F.col("middle") - F.col("last.along_m")) / (F.col("along_m") - F.col("last.along_m"))
    passed = F.timestamp_add("MICROSECOND", F.floor(gap * share * 1000).cast("bigint"), F.col("last.datahora"))
    passes = rows.select("linha", F.when(now, 1).otherwise(-1).alias("direction"), passed.alias("passed"))
    day = Window.partitionBy("linha", "direction", F.to_date("passed")).orderBy("passed")
    wait = F.timestamp_diff("MICROSECOND", F.lag("passed").over(day), F.col("passed")) / 60e6
    gaps = passes.withColumn("gap", wait)
    return gaps.groupBy("linha", "direction", F.hour("passed").alias("hora")).agg(
        F.count("*").alias("passes"), (F.sum(F.col("gap") * F.col("gap")) / F.nullif(2 * F.sum("gap"), F.lit(0.0))).alias("wait_minutes")
    )
