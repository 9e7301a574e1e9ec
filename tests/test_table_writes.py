"""Small tables are written by one task, but computed by as many as their rows had."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import functions as F

from gwaspark.operators.tables import merge_studies, read_table
from gwaspark.session import materialize, work_dir
from gwaspark.sources.sinks import write_snapshot


def test_rows_of_small_tables_keep_their_tasks(spark):
    def with_task(frames):
        for pdf in frames:
            yield pdf.assign(task=TaskContext.get().taskAttemptId())

    rows = spark.range(0, 80, 1, 8).mapInPandas(with_task, "id long, task long")
    written = spark.read.parquet(write_snapshot(rows, work_dir(spark, "test-snapshot"), 0))
    for stored in (written, materialize(rows, "test-small", small=True)):
        assert len(stored.inputFiles()) == 1
        assert stored.select("task").distinct().count() == 8


def test_a_large_study_is_merged_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20k")
    try:
        table = work_dir(spark, "test-large-study")
        rows = spark.range(0, 50_000, 1, 8).select(F.lit("one").alias("study_id"), F.col("id").cast("string").alias("SNP"))
        merge_studies(rows, table, "study_id string, SNP string", lambda merged: merged.distinct())
        stored = read_table(spark, table, "study_id string, SNP string")
        assert stored.count() == 50_000 == stored.distinct().count()
        assert len(stored.inputFiles()) > 1
    finally:
        spark.conf.set(size, before)
