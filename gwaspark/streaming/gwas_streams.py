"""Structured Streaming jobs over association rows as they land.

Rows arrive as Parquet files in a landing folder and are read with the file
source, a bounded number of files per micro-batch, in arrival order.
Progress lives in the streaming checkpoint. Each sink is a ``foreachBatch``
merge that is idempotent for a replayed batch, so a restart from the
checkpoint neither loses nor double-counts rows:

- ``chisq monitor``: Spark's stateful aggregation keeps per-study count, sum
  and max chi-square; updated studies are upserted into a small snapshot
  table, one version per batch.
- ``munge``: Spark's state store keeps the preferred row of every study and SNP.
  The keys that a batch touches are merged into the study-partitioned munged
  table (only touched studies are rewritten), then the per-study QC of those
  studies is refreshed. For state beyond the executors' memory set Spark's
  RocksDB state store.
- ``annotate``: annotated rows not already stored are appended, so exact
  repeats in later batches add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gwaspark.operators import annotate as ann
from gwaspark.operators import munge as mg
from gwaspark.operators import qc
from gwaspark.operators.tables import append_new_rows, read_appended
from gwaspark.plans import sql_fragments as sq
from gwaspark.plans import upsert
from gwaspark.session import work_dir
from gwaspark.sources.sinks import read_latest_snapshot, upsert_snapshot
from gwaspark.sources.tables import GWAS_SCHEMA

GWAS_DDL = ", ".join(f"{name} {kind}" for name, kind in GWAS_SCHEMA.items())
ANNOTATED_DDL = GWAS_DDL + ", rs_id STRING"


def gwas_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    return spark.readStream.schema(GWAS_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)


def _start(df: DataFrame, checkpoint_dir: str, sink, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _stored(spark: SparkSession, batch: DataFrame, name: str) -> DataFrame:
    """The batch's rows, computed once and read in the caller's session.

    A stream's own session has no adaptive planning: each later step would use all
    shuffle partitions, however small the batch.
    """
    path = work_dir(spark, name)
    batch.write.parquet(path)
    return spark.read.parquet(path)


def start_chisq_monitor(
    spark: SparkSession, source_dir: str, checkpoint_dir: str, table_dir: str, files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Running per-study count, sum and max of chi-square over rows with a valid P, late rows included."""
    rows = qc.valid_chisq_rows(gwas_stream(spark, source_dir, files_per_batch))
    agg = rows.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("chisq").alias("sum_chisq"), F.max("chisq").alias("max_chisq")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_snapshot(_stored(spark, batch, "chisq-batch"), batch_id, table_dir, ["study_id"])

    return _start(agg, checkpoint_dir, sink, "update", available_now)


def read_chisq_monitor(spark: SparkSession, table_dir: str) -> DataFrame:
    snap = read_latest_snapshot(spark, table_dir)
    return snap.select(
        "study_id", "n_rows", (F.col("sum_chisq") / F.col("n_rows")).alias("mean_chisq"), "max_chisq"
    )


def start_munge_stream(
    spark: SparkSession, source_dir: str, allowed: DataFrame, checkpoint_dir: str, table_dir: str, qc_dir: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Upsert the munged table by (study_id, SNP) batch by batch and refresh the touched studies' QC.

    Progress and the preferred rows live in the checkpoint.
    """
    rows = mg.valid_annotated(gwas_stream(spark, source_dir, files_per_batch), allowed)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = _stored(spark, batch, "munge-batch")
        upsert.merge_munged(batch, table_dir)
        touched = batch.select("study_id").distinct()
        current = upsert.munged_view(spark, table_dir).join(F.broadcast(touched), "study_id", "left_semi")
        upsert_snapshot(qc.chisq_qc(current, "study_id"), batch_id, qc_dir, ["study_id"])

    return _start(mg.preferred_by_aggregation(rows), checkpoint_dir, sink, "update", available_now)


def start_annotate_stream(
    spark: SparkSession, source_dir: str, allowed: DataFrame, checkpoint_dir: str, table_dir: str,
    files_per_batch: int = 1, available_now: bool = True,
) -> StreamingQuery:
    """Append allow-listed annotated rows; an exact repeat of a stored row is suppressed."""
    identity = list(GWAS_SCHEMA) + ["rs_id"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Repeats go when the rows are appended, so only matched rows are shuffled.
        rows = ann.match_lookup(batch, allowed, distinct=False).where(F.col("rs_id").isNotNull())
        append_new_rows(rows.select(*identity), table_dir, ANNOTATED_DDL, identity)

    return _start(gwas_stream(spark, source_dir, files_per_batch), checkpoint_dir, sink, "append", available_now)


def read_annotated(spark: SparkSession, table_dir: str) -> DataFrame:
    return ann.to_sumstats(read_appended(spark, table_dir, ANNOTATED_DDL))


# Reference SQL (DuckDB, views named like the tables) for the streams' final state after all rows.

MEAN_CHISQ_STREAM_SQL = (
    "SELECT study_id, count(*) AS n_rows, avg(z * z) AS mean_chisq, max(z * z) AS max_chisq FROM (SELECT study_id, "
    + sq.p_to_z("pval") + " AS z FROM gwas_assoc WHERE " + sq.valid_p("pval") + ") GROUP BY study_id"
)

ANNOTATE_STREAM_SQL = "WITH " + sq.ANNOTATED_CTE + " SELECT * FROM annotated"
