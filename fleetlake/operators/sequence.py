"""Per-key sequences without hot tasks.

Many jobs need, for each report, a value from the same vehicle's previous report. A
window partitioned by vehicle alone puts a vehicle's whole history in one task; here the
window is partitioned by vehicle and a time bucket (an hour by default). The value for the
first rows of a bucket comes from a small table with one row per (vehicle, bucket): the
last value of every bucket, carried forward over the buckets before it. The big rows are
shuffled once, by (key, bucket). The bucket table comes from a second, column-pruned scan
through a partial aggregate, so only about one row per (key, bucket) and task crosses the
network for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import clock_hour


def hour_bucket(ts: str = "datahora") -> Column:
    return clock_hour(F.col(ts))


def previous_values(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    payloads: dict[str, Column],
    bucket: Column | None = None,
    following: bool = False,
) -> DataFrame:
    """For each ``name -> expr`` in ``payloads``, add column ``name``: the value of
    ``expr`` on the nearest earlier row of the same ``keys`` (by ``order``) where it is not
    NULL; with ``following``, on the nearest later one. ``bucket`` must be non-decreasing along
    ``order`` (default: the hour of ``datahora``). Rows with a NULL key get NULL.
    """
    # Looking ahead is looking back in descending order.
    turned = F.desc if following else F.asc
    farthest = F.min_by if following else F.max_by
    bucket = hour_bucket() if bucket is None else bucket
    names = list(payloads)
    tmp = {n: f"_v_{n}" for n in names}
    b = df.withColumn("_bucket", bucket).withColumns({tmp[n]: e for n, e in payloads.items()})
    w = Window.partitionBy(*keys, "_bucket").orderBy(*map(turned, order)).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumns({f"_in_{n}": F.last(tmp[n], ignorenulls=True).over(w) for n in names})
    order_key = F.struct(*[F.col(c) for c in order])
    tails = b.groupBy(*keys, "_bucket").agg(
        *[farthest(F.col(tmp[n]), F.when(F.col(tmp[n]).isNotNull(), order_key)).alias(f"_tail_{n}") for n in names]
    )
    wb = Window.partitionBy(*keys).orderBy(turned("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    prior = tails.select(
        *keys, "_bucket", *[F.last(f"_tail_{n}", ignorenulls=True).over(wb).alias(f"_before_{n}") for n in names]
    )
    out = b.join(prior, [*keys, "_bucket"], "left")
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    out = out.withColumns(
        {n: F.when(~key_null, F.coalesce(F.col(f"_in_{n}"), F.col(f"_before_{n}"))) for n in names}
    )
    drop = ["_bucket", *tmp.values(), *[f"_in_{n}" for n in names], *[f"_before_{n}" for n in names]]
    return out.drop(*drop)


def millis_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MILLISECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    return millis_between(start, end).cast("double") / 1000.0
