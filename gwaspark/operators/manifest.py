"""Study manifests: ordered lists of study result paths.

A manifest has one line per study, so ranking it in a single ordered window
is cheap; the association rows it points at are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.functions.keys import study_id_from_path


def with_study_ids(manifest: DataFrame) -> DataFrame:
    return manifest.select("line_no", "path", study_id_from_path("path").alias("study_id"))


def manifest_slice(manifest: DataFrame, start: int = 1, count: int | None = 99) -> DataFrame:
    """Entries at 0-based file-order ranks ``start <= rank < start + count`` (all from ``start`` if count is None)."""
    ranked = with_study_ids(manifest).withColumn(
        "rank", (F.row_number().over(Window.orderBy("line_no")) - 1).cast("bigint")
    )
    cond = F.col("rank") >= F.lit(start)
    if count is not None:
        cond = cond & (F.col("rank") < F.lit(start + count))
    return ranked.where(cond).select("rank", "line_no", "path", "study_id")


def sliced_study_ids(manifest: DataFrame, start: int = 1, count: int | None = 99) -> DataFrame:
    """Distinct study ids of a manifest slice; a study named twice counts once."""
    return manifest_slice(manifest, start, count).select("study_id").distinct()


def manifest_status(manifest: DataFrame, gwas: DataFrame) -> DataFrame:
    """Per entry: its study, its association row count, and ``ok``, ``repeat`` or ``missing``."""
    entries = with_study_ids(manifest)
    first = entries.groupBy("study_id").agg(F.min("line_no").alias("_first"))
    counts = gwas.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_rows"))
    joined = entries.join(first, "study_id", "left").join(counts, "study_id", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint"))
    status = (
        F.when(F.col("line_no") > F.col("_first"), F.lit("repeat"))
        .when(n_rows == 0, F.lit("missing"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("line_no", "study_id", n_rows.alias("n_rows"), status.alias("status"))
