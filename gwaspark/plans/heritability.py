"""Heritability jobs: parse text sumstats, assemble the regression input, fit and report.

``estimate_h2_job`` and ``partitioned_h2_job`` are the entry points with
options and writes. The ``*_query`` functions take a dataset root and return
one result lazily (SNP-level intermediates are checkpointed once per call).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwaspark.functions.normal import liability_factor
from gwaspark.operators import alleles as al
from gwaspark.operators import ld_regression as lr
from gwaspark.operators import lookup as lk
from gwaspark.operators import munge as mg
from gwaspark.operators import partitioned as pt
from gwaspark.operators import qc
from gwaspark.operators import regression_input as ri
from gwaspark.operators.by_chromosome import h2_by_chromosome
from gwaspark.plans.munging import munged, study_qc_rows
from gwaspark.session import materialize, work_dir
from gwaspark.sources import sinks
from gwaspark.sources.sumstats_text import parse_sumstats
from gwaspark.sources.tables import (
    Tables,
    annotation_columns,
    scan_annot_counts,
    scan_gwas,
    scan_ld_scores,
    scan_ld_weights,
    scan_snp_annot,
    scan_snp_list,
    scan_sumstats_files,
    scan_variant_index,
)

SINGLE = ["base"]


# Regression input.


def text_sumstats(t: Tables) -> DataFrame:
    return parse_sumstats(t.sumstats_files())[0]


def gwas_sumstats(t: Tables) -> DataFrame:
    """Munged association studies as regression sumstats (``study = study_id``)."""
    return munged(t).select(F.col("study_id").alias("study"), "SNP", "Z", "N")


def assembled(t: Tables, sumstats: DataFrame, annotations: list[str] | None = None) -> DataFrame:
    return ri.assemble(sumstats, t.ld_scores(), t.ld_weights(), t.annot_counts(), annotations)


def single_score_rows(assembled_rows: DataFrame) -> DataFrame:
    """Rows of a one-annotation input with ``l`` and ``M`` (null when the score was dropped as constant)."""
    return assembled_rows.withColumn("l", F.get(F.col("ld"), 0)).withColumn("M", F.get(F.col("m"), 0))


# One-annotation estimators.


def single_design(assembled_rows: DataFrame, n_blocks: int = ri.DEFAULT_BLOCKS) -> lr.Design:
    return lr.make_design(ri.jackknife_blocks(single_score_rows(assembled_rows), n_blocks))


def study_stats(assembled_rows: DataFrame) -> DataFrame:
    """Per study: n_snps, mean and median-based lambda of Z^2 over all its regression rows."""
    return qc.chisq_qc(assembled_rows, "study").select("study", "n_snps", "mean_chisq", "lambda_gc")


@dataclass
class H2Fit:
    summary: DataFrame
    deletes: DataFrame
    weights_estimates: DataFrame | None
    design: lr.Design


def estimate_h2(
    assembled_rows: DataFrame,
    intercept: float | None = None,
    no_intercept: bool = False,
    two_step: float | None = None,
    chisq_max: float | None = None,
    n_blocks: int = ri.DEFAULT_BLOCKS,
    estimator: str | None = None,
) -> H2Fit:
    """Choose and run the one-annotation estimator; one summary row per study.

    Default: two-step with cutoff 30. A given intercept (or ``no_intercept``,
    which means 1) selects the fixed-intercept fit; combining it with a
    two-step cutoff is an error. ``estimator='free'`` runs the plain
    free-intercept fit.
    """
    if no_intercept:
        intercept = 1.0
    if intercept is not None and two_step is not None:
        raise ValueError("a two-step cutoff cannot be combined with a fixed intercept")
    rows = assembled_rows
    if chisq_max is not None:
        rows = rows.where(F.col("Z") * F.col("Z") < F.lit(float(chisq_max)))
    design = single_design(rows, n_blocks)
    w_est = None
    fixed = intercept is not None
    if fixed:
        jk, w_est = lr.fit_fixed(design, F.lit(float(intercept)))
    elif estimator == "free":
        jk, w_est = lr.fit_free(design)
    else:
        jk = lr.fit_two_step(design, two_step if two_step is not None else lr.DEFAULT_TWO_STEP)
    deletes = jk.select("study", "block", "h2_delete", "intercept_delete")
    fit = lr.summarize(jk, fixed)
    stats = study_stats(rows)
    out = stats.join(fit, "study", "left")
    ratio = F.when(
        F.col("mean_chisq") > F.lit(1.0),
        F.try_divide(F.col("intercept") - F.lit(1.0), F.col("mean_chisq") - F.lit(1.0)),
    )
    ratio = F.lit(None).cast("double") if fixed else ratio
    summary = out.select(
        "study", "n_snps", "h2", "h2_se", "intercept", "intercept_se", "mean_chisq", "lambda_gc", ratio.alias("ratio")
    )
    # One row per study: stored so reports joined onto it plan against stored rows, not the fit chain.
    return H2Fit(materialize(summary, "h2_summary", small=True), deletes, w_est, design)


def with_liability(summary: DataFrame, traits: DataFrame, key: str = "study") -> DataFrame:
    """Liability-scale h2 for case-control studies with both prevalences in (0, 1)."""
    tr = traits.select(F.col("study_id").alias(key), "trait_type", "pop_prev", "samp_prev")
    case_control = F.col("trait_type") == F.lit("case_control")
    # The masked prevalences are staged as columns so the quantile expression refers to attributes.
    staged = summary.join(tr, key, "left").select(
        "*",
        F.when(case_control, F.col("pop_prev")).alias("_k"),
        F.when(case_control, F.col("samp_prev")).alias("_p"),
    )
    joined = staged.withColumn("factor", liability_factor(F.col("_k"), F.col("_p"))).drop("_k", "_p")
    return joined.select(
        key,
        "h2",
        "h2_se",
        "pop_prev",
        "samp_prev",
        "factor",
        (F.col("h2") * F.col("factor")).alias("h2_liab"),
        (F.col("h2_se") * F.col("factor")).alias("h2_liab_se"),
    )


def estimate_h2_job(
    spark: SparkSession,
    sumstats_lines_path: str,
    ld_scores_path: str,
    ld_weights_path: str,
    annot_counts_path: str,
    out_dir: str,
    intercept: float | None = None,
    no_intercept: bool = False,
    two_step: float | None = None,
    chisq_max: float | None = None,
    n_blocks: int = ri.DEFAULT_BLOCKS,
    pop_prev: float | None = None,
    samp_prev: float | None = None,
) -> DataFrame:
    """Fit every text study; write the summary table and the per-study merge and filter log.

    With both prevalences given, liability-scale columns are added.
    """
    sumstats, rejects, file_log = parse_sumstats(scan_sumstats_files(spark, sumstats_lines_path))
    scores, weights = scan_ld_scores(spark, ld_scores_path), scan_ld_weights(spark, ld_weights_path)
    rows = ri.assemble(sumstats, scores, weights, scan_annot_counts(spark, annot_counts_path), SINGLE)
    fit = estimate_h2(rows, intercept, no_intercept, two_step, chisq_max, n_blocks)
    summary = fit.summary
    if pop_prev is not None or samp_prev is not None:
        if pop_prev is None or samp_prev is None:
            raise ValueError("give both prevalences or neither")
        factor = liability_factor(F.lit(float(pop_prev)), F.lit(float(samp_prev)))
        summary = summary.withColumn("h2_liab", F.col("h2") * factor).withColumn("h2_liab_se", F.col("h2_se") * factor)
    cap = float("inf") if chisq_max is None else chisq_max
    sinks.write_table(ri.stage_counts(sumstats, scores, weights, rows, cap), f"{out_dir}/stage_counts")
    sinks.write_table(ri.few_snps(rows), f"{out_dir}/few_snps")
    sinks.write_table(rejects, f"{out_dir}/rejects")
    sinks.write_table(file_log, f"{out_dir}/file_log")
    return spark.read.parquet(sinks.write_table(summary, f"{out_dir}/summary"))


# Partitioned fit.


@dataclass
class PartitionedFit:
    capped: DataFrame
    solved: DataFrame
    terms: DataFrame
    coefs: DataFrame

    def estimates(self) -> DataFrame:
        return pt.annotation_estimates(self.coefs, self.terms)

    def summary(self) -> DataFrame:
        lam = qc.chisq_qc(self.capped, "study").select("study", "lambda_gc")
        return pt.summary(self.solved, self.coefs, self.terms, lam)

    def results(self, overlap: DataFrame) -> DataFrame:
        enrich = pt.overlap_enrichment(self.coefs, self.terms, overlap)
        coef = pt.coefficient_table(self.estimates())
        joined = enrich.join(coef.drop("pos"), ["study", "annot"], "inner")
        return joined.select(
            "study", "annot", "prop_snps", "prop_h2", "prop_h2_se", "enrichment", "enrichment_se",
            "coefficient", "coefficient_se", "coefficient_z",
        )


def fit_partitioned(
    assembled_rows: DataFrame, chisq_max: float | None = None, n_blocks: int = ri.DEFAULT_BLOCKS, intercept: float | None = None
) -> PartitionedFit:
    """Cap, block and fit all kept annotations; the capped rows and the solved blocks are stored once.

    With ``intercept`` the fit is made at that intercept instead of a free one.
    """
    capped = materialize(pt.capped_rows(assembled_rows, chisq_max, n_blocks), "capped")
    solved, terms = pt.fit_partitioned(capped, intercept=intercept)
    solved = materialize(solved, "solved")
    return PartitionedFit(capped, solved, terms, pt.coefficient_rows(solved, terms))


def partitioned_h2_job(
    spark: SparkSession,
    sumstats_lines_path: str,
    ld_scores_path: str,
    ld_weights_path: str,
    annot_counts_path: str,
    snp_annot_path: str,
    out_dir: str,
    chisq_max: float | None = None,
    n_blocks: int = ri.DEFAULT_BLOCKS,
    print_cov: bool = False,
    print_delete_vals: bool = False,
) -> DataFrame:
    """Fit every text study over all annotations; write per-study results, summary and constant-annotation report.

    On request also writes, per study, the coefficient covariance, the total
    delete values and the per-annotation delete values.
    """
    sumstats = parse_sumstats(scan_sumstats_files(spark, sumstats_lines_path))[0]
    scores, weights = scan_ld_scores(spark, ld_scores_path), scan_ld_weights(spark, ld_weights_path)
    counts = scan_annot_counts(spark, annot_counts_path)
    rows = ri.assemble(sumstats, scores, weights, counts)
    fit = fit_partitioned(rows, chisq_max, n_blocks)
    overlap = pt.annot_overlap(scan_snp_annot(spark, snp_annot_path))
    results = fit.results(overlap)
    results_dir = write_results(results, f"{out_dir}/results")
    sinks.write_table(fit.summary(), f"{out_dir}/summary")
    sinks.write_table(ri.stage_counts(sumstats, scores, weights, rows, chisq_max), f"{out_dir}/stage_counts")
    sinks.write_table(ri.few_snps(rows), f"{out_dir}/few_snps")
    sinks.write_table(pt.ld_condition_numbers(rows), f"{out_dir}/ld_condition")
    names = annotation_columns(scores)
    constants = ri.constant_annotations(ri.valid_regression_rows(ri.merge_ld(sumstats, scores, weights, names)), counts, names)
    sinks.write_table(constants.where(F.col("dropped")), f"{out_dir}/dropped_annotations")
    write_jackknife(fit, out_dir, print_cov, print_delete_vals)
    return spark.read.options(header=True, sep="\t").schema(RESULTS_DDL).csv(results_dir)


def write_results(rows: DataFrame, table_dir: str) -> str:
    """Write a new version with one tab-separated file per study; returns its path."""
    path = sinks.fresh_version(rows.sparkSession, table_dir)
    sinks.write_per_study(rows, path, key="study", compression=None)
    return path


def write_jackknife(fit: PartitionedFit, out_dir: str, cov: bool = True, deletes: bool = True) -> str | None:
    """Write per study the coefficient covariance and the delete values; returns the per-annotation files' path."""
    if cov:
        write_results(pt.jackknife_cov(fit.solved, fit.terms), f"{out_dir}/cov")
    if deletes:
        write_results(pt.total_deletes(fit.coefs), f"{out_dir}/delete")
        return write_results(pt.part_deletes(fit.coefs), f"{out_dir}/part_delete")
    return None


RESULTS_DDL = (
    "annot STRING, prop_snps DOUBLE, prop_h2 DOUBLE, prop_h2_se DOUBLE, enrichment DOUBLE, enrichment_se DOUBLE, "
    "coefficient DOUBLE, coefficient_se DOUBLE, coefficient_z DOUBLE, study STRING"
)


# Queries over a dataset root.


def read_sumstats_files_query(spark: SparkSession, root: str) -> DataFrame:
    return text_sumstats(Tables(spark, root))


def sumstats_file_rejects_query(spark: SparkSession, root: str) -> DataFrame:
    return parse_sumstats(Tables(spark, root).sumstats_files())[1]


def assemble_regression_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return assembled(t, text_sumstats(t))


def constant_annots_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = annotation_columns(t.ld_scores())
    rows = ri.valid_regression_rows(ri.merge_ld(text_sumstats(t), t.ld_scores(), t.ld_weights(), names))
    return ri.constant_annotations(rows, t.annot_counts(), names).drop("idx")


def annot_m_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return ri.m_totals(Tables(spark, root).annot_counts())


def jackknife_blocks_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ri.jackknife_blocks(assembled(t, text_sumstats(t))).select("study", "SNP", "block")


def qc_few_snps_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ri.few_snps(assembled(t, text_sumstats(t)))


def chisq_cap_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ri.chisq_caps(assembled(t, text_sumstats(t)))


def filter_chisq_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ri.cap_report(assembled(t, text_sumstats(t)))


def chisq_outlier_snps_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ri.outlier_snps(assembled(t, text_sumstats(t)))


def regression_stage_counts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    sumstats = text_sumstats(t)
    return ri.stage_counts(sumstats, t.ld_scores(), t.ld_weights(), assembled(t, sumstats))


def regression_input_qc_query(spark: SparkSession, root: str) -> DataFrame:
    return qc.finite_z_qc(text_sumstats(Tables(spark, root)), "study")


def ld_condition_number_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return pt.ld_condition_numbers(assembled(t, text_sumstats(t)))


def _single(t: Tables, sumstats: DataFrame) -> DataFrame:
    return assembled(t, sumstats, SINGLE)


def h2_free_intercept_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fit = estimate_h2(_single(t, text_sumstats(t)), estimator="free")
    return fit.summary.select("study", "n_snps", "h2", "h2_se", "intercept", "intercept_se")


def h2_fixed_intercept_query(spark: SparkSession, root: str, intercept: float = 1.0) -> DataFrame:
    t = Tables(spark, root)
    fit = estimate_h2(_single(t, text_sumstats(t)), intercept=intercept)
    return fit.summary.select("study", "n_snps", "h2", "h2_se", "intercept", "intercept_se")


def h2_two_step_query(spark: SparkSession, root: str, cutoff: float = lr.DEFAULT_TWO_STEP) -> DataFrame:
    t = Tables(spark, root)
    fit = estimate_h2(_single(t, text_sumstats(t)), two_step=cutoff)
    return fit.summary.select("study", "n_snps", "h2", "h2_se", "intercept", "intercept_se")


def estimate_h2_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return estimate_h2(_single(t, text_sumstats(t))).summary


def jackknife_delete_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return estimate_h2(_single(t, text_sumstats(t))).deletes.select("study", "block", "h2_delete", "intercept_delete")


def regression_weights_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fit = estimate_h2(_single(t, text_sumstats(t)), estimator="free")
    return lr.final_weights(fit.design, fit.weights_estimates)


def gwas_to_h2_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return estimate_h2(_single(t, gwas_sumstats(t))).summary


def h2_liability_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return with_liability(estimate_h2(_single(t, gwas_sumstats(t))).summary, t.study_traits())


def _partitioned_text(t: Tables) -> PartitionedFit:
    return fit_partitioned(assembled(t, text_sumstats(t)))


def h2_partitioned_query(spark: SparkSession, root: str) -> DataFrame:
    fit = _partitioned_text(Tables(spark, root))
    return fit.estimates().select("study", "annot", "tau", "tau_se", "h2_annot", "h2_annot_se")


def h2_summary_query(spark: SparkSession, root: str) -> DataFrame:
    return _partitioned_text(Tables(spark, root)).summary()


def jackknife_part_delete_query(spark: SparkSession, root: str) -> DataFrame:
    return pt.part_deletes(_partitioned_text(Tables(spark, root)).coefs)


def jackknife_cov_query(spark: SparkSession, root: str) -> DataFrame:
    fit = _partitioned_text(Tables(spark, root))
    return pt.jackknife_cov(fit.solved, fit.terms)


def annot_overlap_query(spark: SparkSession, root: str) -> DataFrame:
    return pt.annot_overlap(Tables(spark, root).snp_annot())


def overlap_enrichment_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fit = _partitioned_text(t)
    return pt.overlap_enrichment(fit.coefs, fit.terms, pt.annot_overlap(t.snp_annot())).drop("c_pos")


def annot_coefficients_query(spark: SparkSession, root: str) -> DataFrame:
    return pt.coefficient_table(_partitioned_text(Tables(spark, root)).estimates()).drop("pos")


def h2_partitioned_results_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return _partitioned_text(t).results(pt.annot_overlap(t.snp_annot()))


def h2_jackknife_files_query(spark: SparkSession, root: str) -> DataFrame:
    """Writes the covariance and delete-value files per study and reads the per-annotation ones back."""
    path = write_jackknife(_partitioned_text(Tables(spark, root)), work_dir(spark, "jackknife"))
    files = spark.read.options(header=True, sep="\t").schema("block INT, annot STRING, tau_delete DOUBLE, study STRING").csv(path)
    return files.select("study", "block", "annot", "tau_delete")


def gwas_to_enrichment_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    fit = fit_partitioned(assembled(t, gwas_sumstats(t)))
    return fit.results(pt.annot_overlap(t.snp_annot()))


def h2_by_chromosome_query(spark: SparkSession, root: str) -> DataFrame:
    """Heritability of every association study, split over the chromosomes."""
    t = Tables(spark, root)
    rows = ri.merge_ld(gwas_sumstats(t), t.ld_scores(), t.ld_weights(), SINGLE).withColumnRenamed("base", "l")
    capped = materialize(pt.capped_rows(materialize(ri.valid_regression_rows(rows), "merged")), "capped")
    chrom_m = t.annot_counts().where("annot = 'base'").groupBy(F.col("chrom").alias("CHR")).agg(F.sum("m").alias("m"))
    return h2_by_chromosome(capped, chrom_m)


def align_text_sumstats_query(spark: SparkSession, root: str) -> DataFrame:
    """Text sumstats with every Z score turned to the allow-list's alleles."""
    t = Tables(spark, root)
    return al.aligned(al.classify(parse_sumstats(t.sumstats_files(), ("A1", "A2"))[0], t.hm3_snps(alleles=True)))


def align_text_sumstats_job(spark: SparkSession, sumstats_lines_path: str, snp_list_path: str, out_dir: str) -> DataFrame:
    """Write the aligned sumstats per study, the rejected files, and per file the rows dropped for their alleles."""
    sumstats, rejects, _ = parse_sumstats(scan_sumstats_files(spark, sumstats_lines_path), ("A1", "A2"))
    classified = materialize(al.classify(sumstats, scan_snp_list(spark, snp_list_path, alleles=True)), "classified")
    sinks.write_table(rejects, f"{out_dir}/rejects")
    sinks.write_table(al.drop_log(classified), f"{out_dir}/allele_log")
    return spark.read.parquet(sinks.write_table(al.aligned(classified), f"{out_dir}/sumstats"))


def study_h2_report_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    qc_rows = study_qc_rows(t).select("study_id", "n_read", "n_kept", "lambda_gc", "low_mean")
    summary = estimate_h2(_single(t, gwas_sumstats(t))).summary
    liab = with_liability(summary, t.study_traits()).select(F.col("study").alias("study_id"), "h2_liab")
    h2 = summary.select(F.col("study").alias("study_id"), "h2", "h2_se", "intercept", "ratio")
    traits = t.study_traits().select("study_id", "trait_type")
    out = qc_rows.join(traits, "study_id", "left").join(h2, "study_id", "left").join(liab, "study_id", "left")
    return out.select(
        "study_id", "trait_type", "n_read", "n_kept", "lambda_gc", "low_mean", "h2", "h2_se", "intercept", "ratio", "h2_liab"
    )


# Reference SQL (DuckDB, views named like the tables) stating what each query returns.

_NUMBER = "'^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def _missing(v: str) -> str:
    return f"(CASE WHEN {v} IS NULL OR {v} IN ('NA', '') THEN NULL ELSE {v} END)"


def _bad(v: str) -> str:
    return f"({v} IS NOT NULL AND {v} NOT IN ('NA', '') AND NOT regexp_matches({v}, {_NUMBER}))"


PARSED_CTES = (
    "lines AS (SELECT file_name, line_no, string_split(trim(regexp_replace(line, '\\r$', '')), chr(9)) AS f "
    "FROM sumstats_files), "
    "hdr AS (SELECT file_name, len(f) AS nf, coalesce(list_position(f, 'SNP'), 0) AS i_snp, "
    "coalesce(list_position(f, 'Z'), 0) AS i_z, coalesce(list_position(f, 'N'), 0) AS i_n FROM lines WHERE line_no = 0), "
    "lf AS (SELECT l.file_name, l.line_no, l.f, h.nf, h.i_snp, h.i_z, h.i_n, "
    "CASE WHEN h.i_z > 0 AND h.i_z <= len(l.f) THEN l.f[h.i_z] END AS zf, "
    "CASE WHEN h.i_n > 0 AND h.i_n <= len(l.f) THEN l.f[h.i_n] END AS nf_, "
    "CASE WHEN h.i_snp > 0 AND h.i_snp <= len(l.f) THEN l.f[h.i_snp] END AS sf "
    "FROM lines l LEFT JOIN hdr h USING (file_name)), "
    "verdict AS (SELECT file_name, count(*) AS n_lines, CASE "
    "WHEN NOT coalesce(bool_or(i_snp > 0 AND i_z > 0 AND i_n > 0), false) THEN 'missing_column' "
    "WHEN bool_or(line_no > 0 AND len(f) <> nf) THEN 'bad_field_count' "
    "WHEN bool_or(line_no > 0 AND (" + _bad("zf") + " OR " + _bad("nf_") + ")) THEN 'bad_value' END AS reason "
    "FROM lf GROUP BY file_name), "
    "parsed AS (SELECT regexp_replace(regexp_replace(regexp_extract(file_name, '([^/]*)$', 1), '\\.gz$', ''), "
    "'\\.sumstats$', '') AS study, file_name, line_no, " + _missing("sf") + " AS SNP, "
    "TRY_CAST(" + _missing("zf") + " AS DOUBLE) AS Z, TRY_CAST(" + _missing("nf_") + " AS DOUBLE) AS N FROM lf "
    "WHERE line_no > 0 AND file_name IN (SELECT file_name FROM verdict WHERE reason IS NULL)), "
    "sumstats AS (SELECT study, SNP, Z, N FROM (SELECT *, row_number() OVER (PARTITION BY study, SNP "
    "ORDER BY line_no, file_name) AS rn FROM parsed WHERE SNP IS NOT NULL AND Z IS NOT NULL AND N IS NOT NULL) "
    "WHERE rn = 1)"
)

READ_SUMSTATS_FILES_SQL = "WITH " + PARSED_CTES + " SELECT study, SNP, Z, N FROM sumstats"

SUMSTATS_FILE_REJECTS_SQL = (
    "WITH " + PARSED_CTES + " SELECT file_name, reason, n_lines FROM verdict WHERE reason IS NOT NULL"
)

# Regression rows: in both LD tables, finite Z, positive N.
REGRESSION_ROWS_CTES = (
    PARSED_CTES + ", reg AS (SELECT s.study, s.SNP, l.CHR, l.BP, s.Z, s.N, w.w_ld FROM sumstats s "
    "JOIN ld_scores l ON s.SNP = l.SNP JOIN ld_weights w ON s.SNP = w.SNP WHERE isfinite(s.Z) AND s.N > 0), "
    "caps AS (SELECT study, max(N) AS max_n, greatest(8e1, 1e-3 * max(N)) AS chisq_max FROM reg GROUP BY study)"
)

ANNOT_M_TOTALS_SQL = "SELECT annot, sum(m) AS m_total FROM annot_counts GROUP BY annot"

CHISQ_CAP_SQL = "WITH " + REGRESSION_ROWS_CTES + " SELECT study, max_n, chisq_max FROM caps"

FILTER_CHISQ_SQL = (
    "WITH " + REGRESSION_ROWS_CTES + " SELECT r.study, c.chisq_max, count(*) AS n_before, "
    "count(*) FILTER (WHERE r.Z * r.Z >= c.chisq_max) AS n_removed, "
    "count(*) FILTER (WHERE r.Z * r.Z < c.chisq_max) AS n_after FROM reg r JOIN caps c USING (study) "
    "GROUP BY r.study, c.chisq_max"
)

CHISQ_OUTLIER_SNPS_SQL = (
    "WITH " + REGRESSION_ROWS_CTES + " SELECT r.study, r.SNP, r.Z, r.N, r.Z * r.Z AS chisq, c.chisq_max "
    "FROM reg r JOIN caps c USING (study) WHERE r.Z * r.Z >= c.chisq_max"
)

QC_FEW_SNPS_SQL = (
    "WITH " + REGRESSION_ROWS_CTES + " SELECT study, count(*) AS n_snps, count(*) < 200000 AS few_snps "
    "FROM reg GROUP BY study"
)

REGRESSION_INPUT_QC_SQL = (
    "WITH " + PARSED_CTES + " SELECT study, count(*) AS n_snps, avg(Z * Z) AS mean_chisq, median(Z * Z) / "
    "4.549e-1 AS lambda_gc, max(Z * Z) AS max_chisq, avg(Z * Z) < 1.02e0 AS low_mean FROM sumstats "
    "WHERE isfinite(Z) GROUP BY study"
)

REGRESSION_STAGE_COUNTS_SQL = (
    "WITH " + REGRESSION_ROWS_CTES + ", "
    "a AS (SELECT s.study, count(*) AS n_read, count(l.SNP) AS n_ref_ld, count(CASE WHEN l.SNP IS NOT NULL "
    "AND w.SNP IS NOT NULL THEN 1 END) AS n_w_ld FROM sumstats s LEFT JOIN ld_scores l ON s.SNP = l.SNP "
    "LEFT JOIN ld_weights w ON s.SNP = w.SNP GROUP BY s.study), "
    "v AS (SELECT r.study, count(*) AS n_valid, count(*) FILTER (WHERE r.Z * r.Z < c.chisq_max) AS n_capped "
    "FROM reg r JOIN caps c USING (study) GROUP BY r.study) "
    "SELECT a.study, a.n_read, a.n_ref_ld, a.n_w_ld, coalesce(v.n_valid, 0) AS n_valid, "
    "coalesce(v.n_capped, 0) AS n_capped FROM a LEFT JOIN v USING (study)"
)

JACKKNIFE_BLOCKS_SQL = (
    "WITH " + REGRESSION_ROWS_CTES + " SELECT study, SNP, CAST(floor((row_number() OVER (PARTITION BY study "
    "ORDER BY CHR, BP, SNP) - 1) * least(count(*) OVER (PARTITION BY study), 200) / count(*) OVER "
    "(PARTITION BY study)) AS INTEGER) AS block FROM reg"
)

ANNOT_OVERLAP_SQL = (
    "WITH u AS (UNPIVOT snp_annot ON base, coding, enhancer, promoter, conserved, tfbs INTO NAME annot VALUE v) "
    "SELECT a.annot AS annot_i, b.annot AS annot_j, CAST(sum(a.v * b.v) AS BIGINT) AS n_overlap, "
    "(SELECT count(*) FROM snp_annot) AS n_total FROM u a JOIN u b ON a.SNP = b.SNP GROUP BY a.annot, b.annot"
)

CONSTANT_ANNOTS_SQL = (
    "WITH " + REGRESSION_ROWS_CTES + ", "
    "u AS (UNPIVOT (SELECT r.study, l.base, l.coding, l.enhancer, l.promoter, l.conserved, l.tfbs FROM reg r "
    "JOIN ld_scores l ON r.SNP = l.SNP) ON base, coding, enhancer, promoter, conserved, tfbs INTO NAME annot VALUE v), "
    "m AS (SELECT annot, sum(m) AS m FROM annot_counts GROUP BY annot) "
    "SELECT u.study, u.annot, min(v) AS min_score, max(v) AS max_score, min(v) = max(v) AS dropped, "
    "any_value(m.m) AS m FROM u LEFT JOIN m USING (annot) GROUP BY u.study, u.annot"
)


def sumstats_file_log_query(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted text file: lines read, dropped as incomplete, dropped as repeated SNPs."""
    return parse_sumstats(Tables(spark, root).sumstats_files())[2]


def h2_total_delete_query(spark: SparkSession, root: str) -> DataFrame:
    """Per text study and block: the partitioned fit's leave-one-block-out total h2."""
    return pt.total_deletes(_partitioned_text(Tables(spark, root)).coefs)


# End-to-end jobs from association rows.


def _association_tables(spark: SparkSession, gwas_path: str, index_path: str, snp_list_path: str):
    gwas = scan_gwas(spark, gwas_path)
    allowed = lk.sized_for_broadcast(
        lk.allowlisted_lookup(scan_variant_index(spark, index_path), scan_snp_list(spark, snp_list_path))
    )
    return gwas, allowed


def gwas_to_h2_job(
    spark: SparkSession, gwas_path: str, index_path: str, snp_list_path: str, ld_scores_path: str,
    ld_weights_path: str, annot_counts_path: str, out_dir: str,
) -> DataFrame:
    """Munge every study, write its sumstats and QC, then fit two-step h2 and write one row per study."""
    gwas, allowed = _association_tables(spark, gwas_path, index_path, snp_list_path)
    munged_rows = materialize(mg.munge(gwas, allowed), "munged")
    sinks.write_per_study(munged_rows, f"{out_dir}/sumstats", compression="gzip")
    sinks.write_table(qc.chisq_qc(munged_rows, "study_id"), f"{out_dir}/qc")
    sumstats = munged_rows.select(F.col("study_id").alias("study"), "SNP", "Z", "N")
    counts = scan_annot_counts(spark, annot_counts_path)
    rows = ri.assemble(sumstats, scan_ld_scores(spark, ld_scores_path), scan_ld_weights(spark, ld_weights_path), counts, SINGLE)
    return spark.read.parquet(sinks.write_table(estimate_h2(rows).summary, f"{out_dir}/summary"))


def gwas_to_enrichment_job(
    spark: SparkSession, gwas_path: str, index_path: str, snp_list_path: str, ld_scores_path: str,
    ld_weights_path: str, annot_counts_path: str, snp_annot_path: str, out_dir: str,
) -> DataFrame:
    """Munge every study, write its sumstats, then partition h2 and write one results file per study."""
    gwas, allowed = _association_tables(spark, gwas_path, index_path, snp_list_path)
    munged_rows = materialize(mg.munge(gwas, allowed), "munged")
    sinks.write_per_study(munged_rows, f"{out_dir}/sumstats", compression="gzip")
    sumstats = munged_rows.select(F.col("study_id").alias("study"), "SNP", "Z", "N")
    rows = ri.assemble(
        sumstats, scan_ld_scores(spark, ld_scores_path), scan_ld_weights(spark, ld_weights_path),
        scan_annot_counts(spark, annot_counts_path),
    )
    results = fit_partitioned(rows).results(pt.annot_overlap(scan_snp_annot(spark, snp_annot_path)))
    path = write_results(results, f"{out_dir}/results")
    return spark.read.options(header=True, sep="\t").schema(RESULTS_DDL).csv(path)


def study_h2_report_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the per-study munging QC, h2 and liability report as a table."""
    return spark.read.parquet(sinks.write_table(study_h2_report_query(spark, root), out_dir))


def study_status(assembled_rows: DataFrame) -> DataFrame:
    """Per study: annotations kept after the constant check, and whether a fit is possible."""
    return (
        assembled_rows.groupBy("study")
        .agg(F.max(F.size("annots")).alias("n_annots"), F.count(F.lit(1)).alias("n_snps"))
        .withColumn("fittable", (F.col("n_annots") > 0) & (F.col("n_snps") > 1))
    )


def study_fit_status_query(spark: SparkSession, root: str) -> DataFrame:
    """Per text study: annotations left after the constant check, regression SNPs, and whether it can be fitted."""
    t = Tables(spark, root)
    return study_status(assembled(t, text_sumstats(t)))
