"""Keyed, study-partitioned tables kept current by merges, without rewriting files in place.

Layout under the table folder:

- ``data/merge=m<id>/study_id=<s>/part-*``: one data folder per merge,
  holding the merged rows of the studies that merge touched;
- ``index/v=<n>-<id>``: snapshot ``n`` of ``(study_id, merge)``, the merge
  whose folder currently holds each study.

A merge reads only the touched studies' current rows, combines them with the
new rows, writes them to a fresh data folder and commits a new index
snapshot. Studies without new rows keep their folder; no file is removed or
overwritten, and a reader sees either the old or the new index.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.session import materialize
from gwaspark.sources.sinks import committed_versions, path_exists, write_snapshot



def _index(spark, table_dir: str) -> tuple[int, DataFrame | None]:
    versions = committed_versions(spark, f"{table_dir}/index")
    if not versions:
        return -1, None
    version, path = versions[-1]
    return version, spark.read.parquet(path)


def _rows(spark, table_dir: str, index: DataFrame, schema: str) -> DataFrame:
    """Rows of the studies in ``index``, each read from its current merge folder."""
    merges = [r[0] for r in index.select("merge").distinct().collect()]
    if not merges:
        return spark.createDataFrame([], schema)
    base = f"{table_dir}/data"
    data = (
        spark.read.option("basePath", base)
        .schema(f"{schema}, merge STRING")
        .parquet(*[f"{base}/merge={m}" for m in merges])
    )
    current = index.select("study_id", "merge")
    return data.join(F.broadcast(current), ["study_id", "merge"], "left_semi").drop("merge")


def read_table(spark, table_dir: str, schema: str) -> DataFrame:
    _, index = _index(spark, table_dir)
    if index is None:
        raise FileNotFoundError(f"no committed table under {table_dir}")
    return _rows(spark, table_dir, index, schema)


def merge_studies(
    new_rows: DataFrame,
    table_dir: str,
    schema: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Replace the touched studies' rows by ``combine(their current rows + new rows)``.

    A study's rows go to one file, or to several if adaptive planning finds them too many for one task.
    """
    spark = new_rows.sparkSession
    staged = materialize(new_rows, "merge_new")
    version, index = _index(spark, table_dir)
    touched = staged.select("study_id").distinct()
    rows = staged
    if index is not None:
        rows = _rows(spark, table_dir, index.join(touched, "study_id", "left_semi"), schema).unionByName(staged)
    merge = f"m{uuid.uuid4().hex}"
    folder = f"{table_dir}/data/merge={merge}"
    combine(rows).hint("rebalance", F.col("study_id")).write.mode("errorifexists").partitionBy("study_id").parquet(folder)
    entries = touched.select("study_id", F.lit(merge).alias("merge"))
    if index is not None:
        entries = index.join(touched, "study_id", "left_anti").unionByName(entries)
    write_snapshot(entries, f"{table_dir}/index", version + 1)


def append_new_rows(new_rows: DataFrame, table_dir: str, schema: str, identity: list[str]) -> None:
    """Append the rows of ``new_rows`` not already in the table (null-safe equality on ``identity``).

    The table is a plain study-partitioned folder that only grows. Replaying
    the same rows appends nothing, which makes the append idempotent for
    micro-batches retried after a failure.
    """
    spark = new_rows.sparkSession
    staged = materialize(new_rows.distinct(), "append_new")
    if path_exists(spark, table_dir):
        studies = staged.select("study_id").distinct()
        current = spark.read.schema(schema).parquet(table_dir).join(F.broadcast(studies), "study_id", "left_semi")
        cond = reduce(lambda a, b: a & b, [staged[c].eqNullSafe(current[c]) for c in identity])
        staged = staged.join(current, cond, "left_anti")
    staged.write.mode("append").partitionBy("study_id").parquet(table_dir)


def read_appended(spark, table_dir: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_dir)
