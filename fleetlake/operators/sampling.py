"""Bounded row samples: uniform draws and first-n extracts.

Each is a top-n over a sort key, which Spark plans as ``TakeOrderedAndProject``: every
task keeps only its best n rows, so nothing but n rows per task reaches the final step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.filters import filter_line

EXTRACT_COLUMNS = ["id", "ordem", "linha", "velocidade", "datahora", "longitude", "latitude"]


def random_sample(df: DataFrame, n: int = 10, seed: int | None = None) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement.

    With a seed, rows are ranked by a hash of (seed, id), which does not depend on how the
    table is split into tasks, so a rerun returns the same rows.
    """
    if seed is None:
        key = F.rand()
    else:
        key = F.xxhash64(F.lit(int(seed)), F.col("id"))
    return df.orderBy(key, F.col("id")).limit(n)


def line_sample(df: DataFrame, line: str = "232", n: int = 1000) -> DataFrame:
    """Up to ``n`` rows of one line (exact text), lowest ids first."""
    return filter_line(df, line).orderBy("id").limit(n)


def extract_coordinates(df: DataFrame, n: int = 1000) -> DataFrame:
    """Up to ``n`` rows with the point as separate longitude and latitude columns."""
    return df.select(*EXTRACT_COLUMNS).orderBy("id").limit(n)
