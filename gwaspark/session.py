"""Session settings and the shared working folder.

Intermediate tables (materialised lookups, upsert targets, streaming sinks)
live under the cluster's checkpoint folder, ``spark.checkpoint.dir``, which
must be storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "gwaspark",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Master and shuffle partitions stay as submitted unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/gwaspark/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str = "stage", small: bool = False):
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    One job computes the rows once; the returned DataFrame's plan starts at
    the stored files, so lineage is cut and the planner sees their real size.
    ``small`` tables (per-study or per-block results) are written as one file.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    (df.repartition(1) if small else df).write.parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df, name: str, max_rows: int):
    """Store ``df`` once and hint a broadcast when its counted row count is within ``max_rows``.

    Beyond the bound the stored rows are returned without a hint, so the join
    falls back to a shuffle join.
    """
    from pyspark.sql import functions as F

    stored = materialize(df, name)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
