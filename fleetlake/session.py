"""Session construction and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def build_session(app: str = "fleetlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for the fleet jobs: AQE on (coalescing and skew joins), Arrow on.

    ``master`` is left to the launcher (spark-submit) unless given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so it must be
    reachable from every executor (HDFS, S3, a shared mount).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work files")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint root for one job's own files."""
    return f"{checkpoint_root(spark)}/fleetlake-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    Cuts the lineage of iterative jobs like ``checkpoint()`` does, and the read-back table
    carries its real size, so later joins are planned on measured statistics.
    """
    spark = df.sparkSession
    path = new_work_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def spread(df):
    """Spread a frame over all task slots when it arrived in fewer partitions.

    Small inputs (one Parquet file of a few row groups) scan as one or two tasks; jobs with
    heavy per-row work rebalance them round-robin first. Inputs already split into at least
    as many partitions as the cluster has slots, as any large table is, pass unchanged. A stream
    is always rebalanced: how its batches will be split is not known before they arrive.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def with_once(df, name: str, value: Column):
    """``df`` with the column ``name``, whose ``value`` is computed once per row.

    Spark copies an expression into every filter and column that uses it, and computes a costly one
    as often. It does not look through ``explode``, here of an array of one.
    """
    return df.withColumn(name, value).withColumn(name, F.explode(F.array(name)))
