"""Whole heritability runs: every text study with both intercept modes, and every study of a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwaspark.operators import manifest as mf
from gwaspark.operators import munge as mg
from gwaspark.operators import partitioned as pt
from gwaspark.operators import regression_input as ri
from gwaspark.operators.ld_regression import regression_weight
from gwaspark.plans import heritability as hr
from gwaspark.plans.munging import allowed_lookup
from gwaspark.session import materialize, work_dir
from gwaspark.sources import sinks
from gwaspark.sources.study_files import study_files
from gwaspark.sources.sumstats_text import parse_sumstats
from gwaspark.sources.tables import Tables, scan_annot_counts, scan_ld_scores, scan_ld_weights, scan_sumstats_files

SUMSTATS_DDL = "SNP STRING, Z DOUBLE, N DOUBLE, A1 STRING, A2 STRING, study_id STRING"
ESTIMATES = ("h2", "h2_se", "intercept", "intercept_se")


def heritability_run(rows: DataFrame, fixed: float = 1.0) -> DataFrame:
    """Two rows per study of the regression input: fitted with a free and with a fixed intercept.

    Studies with several kept annotations get the partitioned fit under its default
    chi-square cap, studies with one the two-step (free) or one-step (fixed) fit without
    a cap, and studies with none no fit. ``few_snps`` and ``collinear`` warn about weak input.
    """
    rows = materialize(rows, "regression-input")
    several, one = rows.where(F.size("annots") > 1), rows.where(F.size("annots") == 1)
    fits = []
    for mode, intercept in (("free", None), ("fixed", fixed)):
        partitioned = hr.fit_partitioned(several, intercept=intercept).summary()
        single = hr.estimate_h2(one, intercept=intercept).summary
        for fit in (partitioned, single):
            values = [F.col(c) for c in ESTIMATES]
            if intercept is not None:
                values[2:] = [F.lit(float(intercept)).alias("intercept"), F.lit(None).cast("double").alias("intercept_se")]
            fits.append(fit.select("study", F.lit(mode).alias("intercept_mode"), *values))
    fitted = fits[0]
    for more in fits[1:]:
        fitted = fitted.unionAll(more)
    modes = F.explode(F.array(F.lit("free"), F.lit("fixed"))).alias("intercept_mode")
    left = ri.cap_report(several).select("study", F.col("n_after").alias("_left"))
    studies = ri.few_snps(rows).join(pt.ld_condition_numbers(rows), "study").join(left, "study", "left").select("*", modes)
    free = F.col("intercept_mode") == "free"
    estimator = F.when(F.col("n_annots") > 1, "partitioned").when(F.col("n_annots") == 1, F.when(free, "two_step").otherwise("one_step"))
    unreliable = F.col("condition_number").isNull() | (F.col("condition_number") > 1e5)
    return studies.join(fitted, ["study", "intercept_mode"], "left").select(
        "study",
        "intercept_mode",
        "n_annots",
        estimator.alias("estimator"),
        F.coalesce("_left", "n_snps").alias("n_snps"),
        "h2",
        "h2_se",
        F.when(free, F.col("intercept")).otherwise(F.lit(float(fixed))).alias("intercept"),
        "intercept_se",
        "few_snps",
        F.when(F.col("n_annots") > 0, unreliable).alias("collinear"),
    )


def heritability_run_job(
    spark: SparkSession, sumstats_path: str, ld_scores_path: str, ld_weights_path: str, annot_counts_path: str, out_dir: str
) -> DataFrame:
    """Fit every study of some sumstats files in both intercept modes; write the summary and the logs.

    ``sumstats_path`` holds plain or compressed text files, or stored lines. All annotations of
    the LD scores take part. The logs give the rejected files and, per study, the SNPs left
    after each merge and under the cap actually used.
    """
    sumstats, rejects, file_log = parse_sumstats(scan_sumstats_files(spark, sumstats_path))
    sumstats = materialize(sumstats, "parsed")
    scores, weights = scan_ld_scores(spark, ld_scores_path), scan_ld_weights(spark, ld_weights_path)
    rows = materialize(ri.assemble(sumstats, scores, weights, scan_annot_counts(spark, annot_counts_path)), "regression-input")
    summary = sinks.write_table(heritability_run(rows), f"{out_dir}/summary")
    used = spark.read.parquet(summary).where("intercept_mode = 'free'").select("study", F.col("n_snps").alias("n_used"))
    counts = ri.stage_counts(sumstats, scores, weights, rows).drop("n_capped").join(used, "study", "left")
    for name, table in (("rejects", rejects), ("file_log", file_log), ("stage_counts", counts)):
        sinks.write_table(table, f"{out_dir}/{name}")
    return spark.read.parquet(summary)


def manifest_to_h2(t: Tables, out_dir: str, study_folder: str | None = None) -> DataFrame:
    """Munge each study of the manifest, write its sumstats, fit h2 from the written files, report every study.

    With ``study_folder`` each listed study's own file in it is read instead of the shared
    association table. Sumstats go to ``<out_dir>/sumstats``, one gzip-compressed file per study. Listed studies
    without rows stay in the report as ``missing``.
    """
    listed = mf.with_study_ids(t.study_manifest()).groupBy("study_id").agg(F.min("line_no").alias("first_line"))
    listed = materialize(listed, "listed")
    if study_folder:
        gwas = study_files(t.study_manifest(), study_folder)[0]
    else:
        gwas = t.gwas_assoc().join(listed.select("study_id"), "study_id", "left_semi")
    sinks.write_per_study(mg.munge(gwas, allowed_lookup(t)), f"{out_dir}/sumstats")
    written = t.spark.read.options(header=True, sep="\t").schema(SUMSTATS_DDL)
    names = sinks.written_partitions(t.spark, f"{out_dir}/sumstats", "study_id")
    munged = written.csv(f"{out_dir}/sumstats") if names else t.spark.createDataFrame([], SUMSTATS_DDL)
    sumstats = munged.select(F.col("study_id").alias("study"), "SNP", "Z", "N")
    summary = hr.estimate_h2(hr.assembled(t, sumstats, hr.SINGLE)).summary.withColumnRenamed("study", "study_id")
    read = gwas.groupBy("study_id").agg(F.count("*").alias("n_read"))
    kept = munged.groupBy("study_id").agg(F.count("*").alias("n_kept"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    report = listed.join(read, "study_id", "left").join(kept, "study_id", "left").join(summary, "study_id", "left")
    report = report.select("study_id", "first_line", count("n_read"), count("n_kept"), count("n_snps"), "h2", "h2_se", "intercept")
    status = F.when(F.col("n_read") == 0, "missing").when(F.col("n_snps") == 0, "no_snps").when(F.col("h2").isNull(), "not_fitted")
    return report.withColumn("status", status.otherwise("ok"))


def partitioned_weights(rows: DataFrame) -> DataFrame:
    """Per study and SNP under the cap: its weight in the partitioned fit."""
    capped = materialize(pt.capped_rows(rows.where(F.size("annots") > 0)), "capped")
    joined = capped.join(pt.study_terms(capped).select("study", "sm", "h0"), "study")
    x = F.aggregate("ld", F.lit(0.0), lambda total, score: total + score) * F.col("N") / F.col("sm")
    return joined.select("study", "SNP", regression_weight(F.col("h0"), F.lit(1.0), x, F.col("w_ld")).alias("weight"))


# Queries over a dataset root.


def _text_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return hr.assembled(t, hr.text_sumstats(t))


def heritability_run_query(spark: SparkSession, root: str) -> DataFrame:
    return heritability_run(_text_rows(spark, root))


def manifest_to_h2_query(spark: SparkSession, root: str) -> DataFrame:
    return manifest_to_h2(Tables(spark, root), work_dir(spark, "manifest"))


def h2_partitioned_fixed_query(spark: SparkSession, root: str, intercept: float = 1.0) -> DataFrame:
    fit = hr.fit_partitioned(_text_rows(spark, root).where(F.size("annots") > 0), intercept=intercept)
    return fit.estimates().select("study", "annot", "tau", "tau_se", "h2_annot", "h2_annot_se")


def regression_weights_partitioned_query(spark: SparkSession, root: str) -> DataFrame:
    return partitioned_weights(_text_rows(spark, root))


def dropped_annotations_query(spark: SparkSession, root: str) -> DataFrame:
    return hr.constant_annots_query(spark, root).where("dropped").select("study", "annot", "m")
