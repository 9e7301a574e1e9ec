"""Keep heritability estimates current as association rows keep landing.

The state folder holds the munged table of ``plans.upsert`` and snapshots of the estimates,
one row for each study. A refresh looks for new rows that come before the stored ones in the
munging's preference order, fits only the studies whose munged values they change, and copies
all other estimates. Estimates are written before rows: a run that stops between the two finds
the same rows again when repeated and ends in the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwaspark.operators import munge as mg
from gwaspark.operators.tables import read_table
from gwaspark.plans import heritability as hr
from gwaspark.plans.munging import allowed_lookup
from gwaspark.plans.upsert import DEFAULT_CUTOFF, TABLE_COLUMNS, TABLE_DDL, merge_munged, preferred_rows
from gwaspark.session import materialize, work_dir
from gwaspark.sources.sinks import committed_versions, path_exists, write_snapshot
from gwaspark.sources.tables import Tables

ESTIMATES_DDL = "study_id string, h2 double, h2_se double"


def winning_rows(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The rows of ``new_rows`` that are new or replace a stored one, and whether their munged values are ``new`` or ``changed``."""
    values = F.struct("Z", "N", "A1", "A2")
    both = stored.withColumn("fresh", F.lit(0)).unionByName(new_rows.withColumn("fresh", F.lit(1)))
    key = Window.partitionBy(mg.KEY)
    ranked = both.withColumns(
        {
            "place": F.row_number().over(key.orderBy(*mg.preference_order(), "fresh")),
            "old": F.max(F.when(F.col("fresh") == 0, values)).over(key),
        }
    )
    new = F.col("old").isNull()
    return ranked.where("place = 1 and fresh = 1").select(*TABLE_COLUMNS, new.alias("new"), (~new & ~F.col("old").eqNullSafe(values)).alias("changed"))


def fit(t: Tables, rows: DataFrame) -> DataFrame:
    """The default heritability estimate of every study of ``rows``, null where none is possible."""
    rows = materialize(rows, "refit")
    sumstats = rows.select(F.col("study_id").alias("study"), "SNP", "Z", F.col("N").cast("double").alias("N"))
    found = hr.estimate_h2(hr.assembled(t, sumstats, hr.SINGLE)).summary.select(F.col("study").alias("study_id"), "h2", "h2_se")
    return rows.select("study_id").distinct().join(found, "study_id", "left")


def refresh_h2_job(t: Tables, gwas: DataFrame, allowed: DataFrame, state_dir: str) -> DataFrame:
    """Merge the landed rows ``gwas`` into the state; returns each study's status and its estimates before and after."""
    spark = gwas.sparkSession
    table_dir, estimates_dir = f"{state_dir}/munged", f"{state_dir}/estimates"
    new_rows = materialize(preferred_rows(gwas, allowed), "landed")
    stored = spark.createDataFrame([], TABLE_DDL)
    if path_exists(spark, f"{table_dir}/index"):
        stored = read_table(spark, table_dir, TABLE_DDL).join(new_rows.select("study_id").distinct(), "study_id", "left_semi")
    won = materialize(winning_rows(stored.select(TABLE_COLUMNS), new_rows), "won")
    counts = won.groupBy("study_id").agg(F.count_if("new").alias("n_new"), F.count_if("changed").alias("n_changed"))
    counts = materialize(counts.where("n_new + n_changed > 0"), "counts", small=True)

    versions = committed_versions(spark, estimates_dir)
    before = spark.read.parquet(versions[-1][1]) if versions else spark.createDataFrame([], ESTIMATES_DDL)
    version = versions[-1][0] + 1 if versions else 0
    current = stored.join(counts, "study_id", "left_semi").join(won, mg.KEY, "left_anti").select(TABLE_COLUMNS)
    fitted = fit(t, current.unionByName(won.join(counts, "study_id", "left_semi").select(TABLE_COLUMNS)))
    kept = before.join(counts, "study_id", "left_anti")
    after = spark.read.parquet(write_snapshot(kept.unionByName(fitted), estimates_dir, version))
    merge_munged(won, table_dir)

    earlier = before.select("study_id", F.col("h2").alias("h2_before"), F.col("h2_se").alias("h2_before_se"), F.lit(True).alias("known"))
    rows = after.join(earlier, "study_id", "left").join(counts, "study_id", "left")
    status = F.when(F.col("known").isNull(), "new").when(F.col("n_new").isNotNull(), "changed").otherwise("unchanged")
    number = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return rows.select("study_id", status.alias("status"), number("n_new"), number("n_changed"), "h2_before", "h2_before_se", "h2", "h2_se")


def refresh_h2_query(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Heritability from the rows landed before ``cutoff``, then refreshed with all later ones."""
    t, state_dir = Tables(spark, root), work_dir(spark, "refresh_h2")
    allowed = allowed_lookup(t)
    early = F.coalesce(F.col("loaded_at") < F.lit(cutoff), F.lit(False))
    refresh_h2_job(t, t.gwas_assoc().where(early), allowed, state_dir)
    return refresh_h2_job(t, t.gwas_assoc().where(~early), allowed, state_dir)
