"""Connected components of a link table, on Spark, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Rows (node, root): for every linked node the smallest node reachable from it.

    ``links`` has columns a and b. Each round first hangs the larger neighbours of a node on
    its smallest one, then the smaller ones, until nothing moves: a component becomes a star
    after a few rounds, however long its chains were. Rounds are written to shared storage.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").union(low.select("a", F.col("low").alias("b")))
        edges = materialize(small.distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
