"""Grid-cell algorithms: the route core of each line, connected corridors, stop sites
and route shapes.

They work on tables of cells (one row per occupied cell), not on rows: a cell table is
bounded by the area the fleet covers, however many reports there are. Rows are joined
back to the cells that pass only at the end. Iterative jobs write the cell table of every
round to the checkpoint folder, which cuts the lineage and gives the planner real sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.geo import has_valid_point
from fleetlake.operators import cellgraph
from fleetlake.operators.spatial import grid_support, keep_rows_in_cells, located
from fleetlake.session import materialize

# Cell coordinates are packed into one BIGINT whose order is (cell_x, then cell_y).
_OFFSET = 1 << 30
_SCALE = 1 << 31

NEIGHBOURS = cellgraph.NEIGHBOURS


def _offsets():
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in NEIGHBOURS])


def cell_node(cx="cell_x", cy="cell_y"):
    return (F.col(cx) + F.lit(_OFFSET)) * F.lit(_SCALE) + (F.col(cy) + F.lit(_OFFSET))


def node_x(node):
    return (F.floor(node / F.lit(_SCALE)) - F.lit(_OFFSET)).cast("bigint")


def node_y(node):
    return (F.pmod(node, F.lit(_SCALE)) - F.lit(_OFFSET)).cast("bigint")


def _line_key(df: DataFrame) -> DataFrame:
    """Add a NULL-safe equi-join key for ``linha``."""
    return df.withColumn("_null_line", F.col("linha").isNull()).withColumn("_line", F.coalesce("linha", F.lit("")))


def route_core(df: DataFrame, cell: float = 500.0, k: int = 5) -> DataFrame:
    """Rows that survive repeated peeling of sparse neighbourhoods of their own line.

    A row survives a round when the 3 x 3 block of cells around its own holds at least
    ``k`` surviving rows of its line. Rows of one cell share that block, so the peeling
    runs on (line, cell) counts until no cell is dropped: the result is the largest set in
    which every row passes, whatever the order of removal.
    """
    keys = ["_null_line", "_line"]
    rows = located(df, cell)
    alive = _line_key(rows).groupBy(*keys, "cell_x", "cell_y").agg(F.count("*").alias("n"))
    alive = materialize(alive, "core-cells")
    size = alive.count()
    while size:
        spread = alive.select(*keys, "cell_x", "cell_y", "n", F.explode(_offsets()).alias("o")).select(
            *keys,
            (F.col("cell_x") + F.col("o.dx")).alias("cell_x"),
            (F.col("cell_y") + F.col("o.dy")).alias("cell_y"),
            "n",
        )
        block = spread.groupBy(*keys, "cell_x", "cell_y").agg(F.sum("n").alias("block"))
        nxt = alive.join(block, [*keys, "cell_x", "cell_y"]).filter(F.col("block") >= k).drop("block")
        nxt = materialize(nxt, "core-cells")
        new_size = nxt.count()
        alive = nxt
        if new_size == size:
            break
        size = new_size
    cells = alive.select(
        F.when(~F.col("_null_line"), F.col("_line")).alias("linha"), "cell_x", "cell_y"
    )
    return keep_rows_in_cells(rows, cells).select(*df.columns)


def connected_cells(cells: DataFrame, group: list[str]) -> DataFrame:
    """Label each cell with the smallest (cell_x, cell_y) of its connected set.

    Cells of the same ``group`` (non-NULL key columns) are adjacent when both coordinates
    differ by at most 1. Min-label propagation with pointer jumping: each round a cell takes
    the smallest label among itself and its neighbours and then jumps twice to its label's
    label, so rounds grow with the logarithm of a corridor's length rather than its length.
    Each round is written to the checkpoint folder with a flag of the labels that changed.
    Adds ``component_x``, ``component_y``.
    """
    nodes = materialize(cells.select(*group, "cell_x", "cell_y").distinct().withColumn("node", cell_node()), "cc-nodes")
    near = nodes.select(*group, "node", "cell_x", "cell_y", F.explode(_offsets()).alias("o")).select(
        *group,
        F.col("node").alias("src"),
        (F.col("cell_x") + F.col("o.dx")).alias("cell_x"),
        (F.col("cell_y") + F.col("o.dy")).alias("cell_y"),
    )
    edges = near.join(nodes.withColumnRenamed("node", "dst"), [*group, "cell_x", "cell_y"]).select(*group, "src", "dst")
    edges = materialize(edges.filter(F.col("src") != F.col("dst")), "cc-edges")
    labels = nodes.select(*group, "node", F.col("node").alias("label"))

    def jump(df: DataFrame) -> DataFrame:
        hop = df.select(*group, F.col("node").alias("label"), F.col("label").alias("hop_label"))
        return df.join(hop, [*group, "label"], "left").select(
            *group, "node", F.least("label", F.coalesce("hop_label", "label")).alias("label"), "old"
        )

    while True:
        nbr = (
            edges.join(labels.select(*group, F.col("node").alias("dst"), F.col("label").alias("nl")), [*group, "dst"])
            .groupBy(*group, "src")
            .agg(F.min("nl").alias("nl"))
            .withColumnRenamed("src", "node")
        )
        step = labels.join(nbr, [*group, "node"], "left").select(
            *group, "node", F.least("label", F.coalesce("nl", "label")).alias("label"), F.col("label").alias("old")
        )
        step = jump(jump(step)).withColumn("changed", F.col("label") != F.col("old")).drop("old")
        labels = materialize(step, "cc-labels")
        if labels.filter("changed").limit(1).count() == 0:
            break
        labels = labels.drop("changed")
    out = labels.select(
        *group,
        node_x(F.col("node")).alias("cell_x"),
        node_y(F.col("node")).alias("cell_y"),
        node_x(F.col("label")).alias("component_x"),
        node_y(F.col("label")).alias("component_y"),
    )
    return cells.join(out, [*group, "cell_x", "cell_y"])


CORRIDOR_SCHEMA = T.StructType(
    [
        T.StructField("linha", T.StringType()),
        T.StructField("cell_x", T.LongType()),
        T.StructField("cell_y", T.LongType()),
        T.StructField("reports", T.LongType()),
        T.StructField("component_x", T.LongType()),
        T.StructField("component_y", T.LongType()),
    ]
)


def by_line(cells: DataFrame) -> GroupedData:
    """Cells grouped by line, the lines dealt over all task slots: tables of cells are small, and
    Spark would give them to one task, but each line takes time."""
    return cells.repartition(cells.sparkSession.sparkContext.defaultParallelism, "linha").groupBy("linha")


def line_corridors(dense: DataFrame) -> DataFrame:
    """Connected sets of each line's dense cells (``linha, cell_x, cell_y, reports``).

    One group per line holds that line's dense cells only, a number fixed by the area its
    route covers, however many reports the table has; the reports themselves were already
    reduced to cell counts by a partial aggregate.
    """
    return by_line(dense.select("linha", "cell_x", "cell_y", "reports")).applyInPandas(cellgraph.label_corridors, CORRIDOR_SCHEMA)


def corridor_components(df: DataFrame, cell: float = 500.0, min_count: int = 3) -> DataFrame:
    """Dense cells of each line grouped into connected corridors with their totals."""
    dense = grid_support(df, cell).filter(F.col("linha").isNotNull() & (F.col("reports") >= min_count))
    # used twice below (totals and the cells): written once so the aggregate and the
    # per-line step run once
    labelled = materialize(line_corridors(dense), "corridors")
    totals = labelled.groupBy("linha", "component_x", "component_y").agg(
        F.count("*").alias("component_cells"), F.sum("reports").cast("bigint").alias("component_reports")
    )
    return labelled.join(totals, ["linha", "component_x", "component_y"]).select(
        "linha", "cell_x", "cell_y", "reports", "component_x", "component_y", "component_cells", "component_reports"
    )


def stop_sites(df: DataFrame, cell: float = 100.0, min_reports: int = 5) -> DataFrame:
    """Stop sites: connected groups of cells where buses report speed 0 at least
    ``min_reports`` times, with their centre, usage and time span.

    One row per site: ``site_x, site_y`` (its smallest cell), ``cells``, ``reports``,
    ``vehicles``, ``lines``, ``longitude``, ``latitude`` (mean of its reports),
    ``first_seen``, ``last_seen``.
    """
    stopped = located(df.filter((F.col("velocidade") == 0) & has_valid_point()), cell)
    dense = stopped.groupBy("cell_x", "cell_y").agg(F.count("*").alias("reports")).filter(F.col("reports") >= min_reports)
    dense = materialize(dense, "stop-cells")
    sites = connected_cells(dense.withColumn("_all", F.lit(0)), ["_all"]).drop("_all", "reports")
    tagged = stopped.join(sites, ["cell_x", "cell_y"])
    return tagged.groupBy(F.col("component_x").alias("site_x"), F.col("component_y").alias("site_y")).agg(
        F.count_distinct("cell_x", "cell_y").alias("cells"),
        F.count("*").alias("reports"),
        F.count_distinct("ordem").alias("vehicles"),
        F.count_distinct("linha").alias("lines"),
        F.avg("longitude").alias("longitude"),
        F.avg("latitude").alias("latitude"),
        F.min("datahora").alias("first_seen"),
        F.max("datahora").alias("last_seen"),
    )


ROUTE_SHAPE_SCHEMA = T.StructType(
    [
        T.StructField("linha", T.StringType()),
        T.StructField("component_x", T.LongType()),
        T.StructField("component_y", T.LongType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("cell_x", T.LongType()),
        T.StructField("cell_y", T.LongType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("reports", T.LongType()),
    ]
)


def on_route_map(df: DataFrame) -> DataFrame:
    """Reports that can lie on a route: of a line, and with a point other than (0, 0), which
    devices send when they have none."""
    nowhere = (F.col("longitude") == 0) & (F.col("latitude") == 0)
    return df.filter(F.col("linha").isNotNull() & has_valid_point() & ~nowhere)


def route_cells(df: DataFrame, cell: float = 500.0, min_count: int = 3, min_share: float = 1e-4) -> DataFrame:
    """The cells of each line's route: ``linha, cell_x, cell_y, reports, longitude, latitude`` (the
    mean position). A cell needs ``min_count`` reports and ``min_share`` of its line's reports, so
    that stray points do not add up to routes as the table grows."""
    cells = located(on_route_map(df), cell).groupBy("linha", "cell_x", "cell_y").agg(
        F.count("*").alias("reports"), F.avg("longitude").alias("longitude"), F.avg("latitude").alias("latitude")
    )
    cells = materialize(cells, "route-cells")
    least = cells.groupBy("linha").agg(F.greatest(F.lit(min_count), F.sum("reports") * min_share).alias("least"))
    return cells.join(least, "linha").filter(F.col("reports") >= F.col("least")).drop("least")


def route_shapes(df: DataFrame, cell: float = 500.0, min_count: int = 3) -> DataFrame:
    """Each line's whole route as ordered paths of points.

    The line's dense cells are grouped into corridors (``component_x, component_y``). Part 0 of
    a corridor is the longest way across it; side branches and the other halves of loops follow
    as further parts that start and end on cells already drawn. Each cell stands for the mean
    position of its reports. The per-line step sees cells, not reports.
    """
    return by_line(route_cells(df, cell, min_count)).applyInPandas(cellgraph.route_paths, ROUTE_SHAPE_SCHEMA)
