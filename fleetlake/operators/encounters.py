"""Buses of one line that run together: a join in space and time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import boxes, globe_axes, haversine, mercator_defined, mercator_x, mercator_y
from fleetlake.operators.sequence import millis_between, previous_values
from fleetlake.session import materialize

# A box is several times as wide as the distance and time within which buses meet, so that most
# rows lie in one or two boxes.
BOX_PER_REACH = 4


def moves(df: DataFrame, minutes: float = 30.0) -> DataFrame:
    """Reports that moved: those whose vehicle's previous located report is at most ``minutes`` old
    and lies elsewhere, with the change in Mercator metres (``move_x``, ``move_y``)."""
    somewhere = mercator_defined() & ~((F.col("longitude") == 0) & (F.col("latitude") == 0))
    rows = df.filter(F.col("ordem").isNotNull() & somewhere)
    rows = rows.select("id", "ordem", "linha", "datahora", "longitude", "latitude")
    rows = previous_values(rows, ["ordem"], ["datahora", "id"], {"last": F.struct("longitude", "latitude", "datahora")})
    rows = rows.filter(millis_between(F.col("last.datahora"), F.col("datahora")) <= int(minutes * 60000))
    last = F.col("last.longitude"), F.col("last.latitude")
    rows = rows.withColumns({"move_x": mercator_x() - mercator_x(*last), "move_y": mercator_y() - mercator_y(*last)})
    return rows.filter((F.col("move_x") != 0) | (F.col("move_y") != 0)).drop("last")


def bunched_vehicles(df: DataFrame, metres: float = 500.0, minutes: float = 2.0) -> DataFrame:
    """Pairs of vehicles of one line that meet while heading the same way, per day.

    Two reports meet if they are at most ``metres`` and ``minutes`` apart and their last moves point
    the same way. Each report is put in every box of space and time within half that reach. Reports
    that meet share a box, also at a box's edge or at midnight; a pair that shares several is taken
    from the first. Both sides of the join are the same rows, which are shuffled once. Standing buses,
    which crowd terminals, have no direction and are left out before the join."""
    rows = materialize(moves(df).filter(F.col("linha").isNotNull()), "moves")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    axes = dict(zip(["x", "y", "z", "time"], [*globe_axes(), millis_between(epoch, F.col("datahora"))]))
    reach = [metres + 1] * 3 + [minutes * 60000 + 1]
    near = boxes([F.col(a) for a in axes], [r / 2 for r in reach], [r * BOX_PER_REACH for r in reach], neighbours=True)
    columns = ["ordem", "datahora", "longitude", "latitude", "move_x", "move_y"]
    placed = rows.withColumns(axes).select("linha", *columns, *(n.alias(a) for n, a in zip(near, axes)))
    for a in axes:
        placed = placed.select("*", F.posexplode(a).alias(f"nth_{a}", f"box_{a}")).drop(a)
    keys = ["linha", *(f"box_{a}" for a in axes)]
    columns += [f"nth_{a}" for a in axes]
    a, b = (placed.select(*keys, *(F.col(c).alias(f"{side}_{c}") for c in columns)) for side in "ab")
    pairs = a.join(b, keys).filter(
        (F.col("a_ordem") < F.col("b_ordem"))
        & (F.abs(millis_between(F.col("a_datahora"), F.col("b_datahora"))) <= int(minutes * 60000))
        & (F.greatest(*(F.least(f"a_nth_{x}", f"b_nth_{x}") for x in axes)) == 0)
        & (F.col("a_move_x") * F.col("b_move_x") + F.col("a_move_y") * F.col("b_move_y") > 0)
        & (haversine("a_longitude", "a_latitude", "b_longitude", "b_latitude") <= metres)
    )
    day = F.to_date("a_datahora").alias("dia")
    return pairs.groupBy("linha", day, F.col("a_ordem").alias("vehicle_a"), F.col("b_ordem").alias("vehicle_b")).agg(
        F.count("*").alias("meetings"), F.min("a_datahora").alias("first_time"), F.max("a_datahora").alias("last_time")
    )
