"""Writers: tab-separated sumstats files per study, one-shot tables and versioned snapshots.

Per-study sinks write ``<out>/study_id=<id>/part-*`` with Spark's partitioned
writer, so every executor writes its own studies and nothing is collected.
Resuming lists the study folders already committed (a job commits them
atomically) and appends only the others. No writer deletes or overwrites an
existing path: every other table goes to a fresh version folder, so neither a
stopped run nor one with other options can leave its rows in a later result.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def written_partitions(spark: SparkSession, out_dir: str, column: str) -> list[str]:
    """Values of ``column`` that already have a committed folder under ``out_dir``."""
    fs, hpath = _fs_and_path(spark, out_dir)
    if not fs.exists(hpath):
        return []
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            # Spark escapes special characters in partition folder names as %XX.
            values.append(unquote(name[len(prefix):]))
    return values


# Values keep their outer spaces.
TSV = {"header": True, "sep": "\t", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_tsv(df: DataFrame, out_dir: str, compression: str | None = None, single_file: bool = True) -> None:
    """One tab-separated text file with a header row (Spark's CSV writer; no index column)."""
    # Only the write itself is serial; what comes before keeps its tasks.
    writer_df = df.repartition(1) if single_file else df
    writer = writer_df.write.mode("errorifexists").options(**TSV)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(out_dir)


def write_per_study(
    df: DataFrame,
    out_dir: str,
    key: str = "study_id",
    fmt: str = "csv",
    compression: str | None = "gzip",
    resume: bool = True,
) -> list[str]:
    """Write one folder with one file per study; returns the studies written by this call.

    Rows are clustered by study; the SNP allow-list bounds a study's rows.
    With ``resume`` the studies already committed under ``out_dir`` are skipped.
    """
    spark = df.sparkSession
    done = written_partitions(spark, out_dir, key) if resume else []
    todo = df.where(~F.col(key).isin(done)) if done else df
    # Only studies without a committed folder are written, so appending never mixes runs.
    writer = todo.repartition(key).write.mode("append").partitionBy(key)
    if fmt == "csv":
        writer = writer.options(**TSV)
        if compression:
            writer = writer.option("compression", compression)
        writer.csv(out_dir)
    else:
        writer.parquet(out_dir)
    return sorted(set(written_partitions(spark, out_dir, key)) - set(done))


def is_committed(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def committed_versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str]]:
    """Committed snapshot folders ``v=<n>-<id>`` under ``table_dir`` as sorted ``(n, path)``."""
    fs, hpath = _fs_and_path(spark, table_dir)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            path = f"{table_dir.rstrip('/')}/{name}"
            if is_committed(spark, path):
                out.append((int(name[2:].split("-")[0]), path))
    return sorted(out)


def fresh_version(spark: SparkSession, table_dir: str) -> str:
    """Path of a new version folder after the committed ones."""
    last = max((v for v, _ in committed_versions(spark, table_dir)), default=-1)
    return f"{table_dir.rstrip('/')}/v={last + 1:012d}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the newest version of a Parquet table; returns the version's path."""
    path = fresh_version(df.sparkSession, table_dir)
    df.write.mode("errorifexists").parquet(path)
    return path


def write_snapshot(df: DataFrame, table_dir: str, version: int) -> str:
    """Write ``df`` as snapshot ``version`` in a fresh folder; returns its path.

    Only the write is one task: what computes the rows keeps its own tasks and their memory.
    """
    path = f"{table_dir.rstrip('/')}/v={version:012d}-{uuid.uuid4().hex}"
    df.repartition(1).write.mode("errorifexists").parquet(path)
    return path


def upsert_snapshot(updates: DataFrame, version: int, table_dir: str, keys: list[str]) -> None:
    """Write snapshot ``version``: the latest earlier snapshot with ``updates`` replacing rows by ``keys``.

    A version already committed is left as it is, so a micro-batch replayed
    after a restart changes nothing. Meant for small keyed tables (one row per
    study).
    """
    spark = updates.sparkSession
    versions = committed_versions(spark, table_dir)
    if any(v == version for v, _ in versions):
        return
    earlier = [p for v, p in versions if v < version]
    merged = updates
    if earlier:
        previous = spark.read.parquet(earlier[-1])
        merged = previous.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
    write_snapshot(merged, table_dir, version)


def read_latest_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return spark.read.parquet(versions[-1][1])
