"""Bounded samples of labelled rows, for models that are trained on the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

PER_LABEL = 1_000  # most rows of one label; up to here Spark ranks them before it shuffles


def sample(rows: DataFrame, ids: DataFrame, max_rows: int) -> list[Row]:
    """At most ``max_rows`` of ``rows``, those whose doc_id in ``ids`` has the smallest hash.

    The choice is made on ids alone, so that only the chosen texts are moved."""
    chosen = ids.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return rows.join(F.broadcast(chosen), "doc_id", "left_semi").limit(max_rows).collect()  # both bounded by max_rows


def sample_by_label(rows: DataFrame, label: str, max_rows: int, per_label: int = PER_LABEL) -> list[Row]:
    """At most ``max_rows`` of ``rows`` and ``per_label`` of each value of ``label``.

    The labels take turns, so a rare one is not crowded out by the others."""
    turn = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id"))
    ranked = rows.where("doc_id IS NOT NULL").select("doc_id", F.col(label), turn.alias("turn")).where(F.col("turn") <= per_label)
    return sample(rows, ranked.orderBy("turn", F.xxhash64("doc_id"), "doc_id").limit(max_rows), max_rows)
