"""Tables built from the stores of reports: the cleaned table that analysis works from, and one
history of all stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.feedfields import speed_of_text
from fleetlake.operators import dedupe, filters
from fleetlake.operators.grid import route_cells
from fleetlake.operators.spatial import keep_rows_in_cells, located
from fleetlake.plans.ingest import accepted_records
from fleetlake.schema import REPORT_KEY
from fleetlake.session import materialize
from fleetlake.sources import tables


def build_clean_table(df: DataFrame, table: str) -> DataFrame:
    """Write the clean reports of ``df`` to a new positions table: no reloaded copies, unlisted
    lines, speed outliers or points off their line's route.

    Returns ``step, filter, rows_before, removed``. Rows are counted as they pass, so no filter needs
    a scan of its own. Routes are found from the rows that reach the last filter."""
    seen = []

    def counted(rows: DataFrame) -> DataFrame:
        seen.append(Observation())
        return rows.observe(seen[-1], F.count(F.lit(1)).alias("rows"))

    rows = counted(dedupe.deduplicate(counted(df)))
    rows = counted(filters.keep_lines(rows))
    rows = materialize(counted(filters.remove_speed_outliers(rows)), "listed-reports")
    on_route = keep_rows_in_cells(located(rows), materialize(route_cells(rows), "routes")).select(*df.columns)
    tables.append_positions(on_route, table)
    # Spark skips the steps of an empty table, and then observes nothing.
    counts = [0] * len(seen) if df.isEmpty() else [observed.get["rows"] for observed in seen]
    counts.append(tables.read_positions(df.sparkSession, table).count())  # from the files' footers
    names = ["reloaded copies", "unlisted lines", "speed outliers", "off route"]
    report = [(i + 1, name, counts[i], counts[i] - counts[i + 1]) for i, name in enumerate(names)]
    return df.sparkSession.createDataFrame(report, "step int, filter string, rows_before long, removed long")


def merge_stores(spark: SparkSession, positions: DataFrame, target: DataFrame, lake: DataFrame, feed: DataFrame, table: str) -> DataFrame:
    """Write one history of all reports to a new table partitioned by day, and return it.

    One row per distinct report, with the number of times each store holds it. Speeds of the lake are
    text; those that are no whole number count as unknown. Feed records count if the strict loader
    accepts them."""
    merged = dedupe.count_by_store({
        "in_positions": positions,
        "in_target": target,
        "in_lake": lake.withColumn("velocidade", speed_of_text(F.col("velocidade"))),
        "in_feed": accepted_records(feed),
    })
    # Each day goes to several tasks by a hash of the report, so a busy day is no single task's work.
    merged.sortWithinPartitions("dia").write.partitionBy("dia").parquet(table)
    return spark.read.schema(merged.schema).parquet(table).select(*REPORT_KEY, "dia", *merged.columns[len(REPORT_KEY) + 1 :])
