"""Munging jobs: from association rows to one Z score per (study, rsID), with QC.

``munge_studies_job`` is the batch entry point: it writes the munged sumstats
(one gzipped TSV per study, resumable), the per-study QC table and the stage
counts. The ``*_query`` functions return single results lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwaspark.functions.normal import p_to_z, signed_z
from gwaspark.operators import lookup as lk
from gwaspark.operators import munge as mg
from gwaspark.operators import qc
from gwaspark.operators.annotate import rsid_match_rate
from gwaspark.plans import sql_fragments as sq
from gwaspark.session import materialize
from gwaspark.sources import sinks
from gwaspark.sources.tables import Tables, scan_gwas, scan_snp_list, scan_variant_index


def allowed_lookup(t: Tables) -> DataFrame:
    return lk.sized_for_broadcast(lk.allowlisted_lookup(t.variant_lookup(), t.hm3_snps()))


def munge_studies_job(
    spark: SparkSession, gwas_path: str, index_path: str, snp_list_path: str, out_dir: str
) -> dict[str, list[str] | str]:
    """Munge every study; write sumstats per study, the QC table and the stage counts.

    The munged rows are stored once and feed all three outputs.
    """
    gwas = scan_gwas(spark, gwas_path)
    allowed = lk.sized_for_broadcast(
        lk.allowlisted_lookup(scan_variant_index(spark, index_path), scan_snp_list(spark, snp_list_path))
    )
    munged = materialize(mg.munge(gwas, allowed), "munged")
    written = sinks.write_per_study(munged, f"{out_dir}/sumstats", compression="gzip")
    return {
        "written": written,
        "qc": sinks.write_table(qc.chisq_qc(munged, "study_id"), f"{out_dir}/qc"),
        "stage_counts": sinks.write_table(mg.stage_counts(gwas, allowed, munged), f"{out_dir}/stage_counts"),
    }


def gwas_validation_job(spark: SparkSession, gwas_path: str, out_dir: str) -> dict[str, str]:
    """Split association rows into valid rows (written onward) and quarantined rows with reasons."""
    gwas = scan_gwas(spark, gwas_path)
    return {
        "valid": sinks.write_table(mg.valid_rows(gwas), f"{out_dir}/valid"),
        "quarantine": sinks.write_table(mg.quarantined_rows(gwas), f"{out_dir}/quarantine"),
    }


def munged(t: Tables) -> DataFrame:
    return mg.munge(t.gwas_assoc(), allowed_lookup(t))


# Queries over a dataset root.


def munge_studies_query(spark: SparkSession, root: str) -> DataFrame:
    return munged(Tables(spark, root))


def dedupe_by_rsid_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mg.deduped_rows(t.gwas_assoc(), allowed_lookup(t)).drop("Z")


def munge_stage_counts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    allowed = allowed_lookup(t)
    gwas = t.gwas_assoc()
    return mg.stage_counts(gwas, allowed, mg.munge(gwas, allowed))


def gwas_row_validation_query(spark: SparkSession, root: str) -> DataFrame:
    return mg.quarantined_rows(Tables(spark, root).gwas_assoc())


def duplicate_snp_conflicts_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mg.duplicate_conflicts(t.gwas_assoc(), allowed_lookup(t))


def allowlist_coverage_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return mg.allowlist_coverage(t.gwas_assoc(), t.hm3_snps(), munged(t))


def p_to_z_query(spark: SparkSession, root: str) -> DataFrame:
    gwas = Tables(spark, root).gwas_assoc()
    return gwas.select("study_id", "chrom", "pos", "pval", p_to_z("pval").alias("z"))


def signed_z_scores_query(spark: SparkSession, root: str) -> DataFrame:
    gwas = Tables(spark, root).gwas_assoc()
    return gwas.select("study_id", "chrom", "pos", "beta", "pval", signed_z("pval", "beta").alias("signed_z"))


def sumstats_qc_query(spark: SparkSession, root: str) -> DataFrame:
    return qc.chisq_qc(munged(Tables(spark, root)), "study_id")


def lambda_gc_approx_query(spark: SparkSession, root: str) -> DataFrame:
    return qc.lambda_gc_approx(munged(Tables(spark, root)), "study_id")


def study_qc_rows(t: Tables) -> DataFrame:
    """Per association study: read, matched, kept, and the chi-square QC of its munged rows."""
    gwas = t.gwas_assoc()
    allowed = allowed_lookup(t)
    m = mg.munge(gwas, allowed)
    rate = rsid_match_rate(gwas, lk.lookup_keys(t.variant_lookup(), require_rsid=True))
    stats = qc.chisq_qc(m, "study_id")
    out = rate.join(stats, "study_id", "left")
    n_kept = F.coalesce(F.col("n_snps"), F.lit(0).cast("bigint"))
    return out.select(
        "study_id",
        F.col("n_rows").alias("n_read"),
        "n_matched",
        n_kept.alias("n_kept"),
        "mean_chisq",
        "lambda_gc",
        "max_chisq",
        "low_mean",
    )


def study_qc_report_query(spark: SparkSession, root: str) -> DataFrame:
    return study_qc_rows(Tables(spark, root))


def repeat_row_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return qc.repeat_row_counts(Tables(spark, root).gwas_assoc())


def late_rows_per_study_query(spark: SparkSession, root: str) -> DataFrame:
    return qc.late_rows(Tables(spark, root).gwas_assoc())



# Reference SQL (DuckDB, views named like the tables) stating what each query returns.

MUNGE_STUDIES_SQL = "WITH " + sq.DEDUPED_CTE + " SELECT * FROM munged"

DEDUPE_BY_RSID_SQL = "WITH " + sq.DEDUPED_CTE + " SELECT * FROM deduped"

MUNGE_STAGE_COUNTS_SQL = (
    "WITH " + sq.DEDUPED_CTE + ", "
    "r AS (SELECT study_id, count(*) AS n_read FROM gwas_assoc GROUP BY study_id), "
    "a AS (SELECT study_id, count(*) AS n_annotated FROM annotated GROUP BY study_id), "
    "v AS (SELECT study_id, count(*) AS n_valid FROM valid GROUP BY study_id), "
    "k AS (SELECT study_id, count(*) AS n_kept FROM munged GROUP BY study_id) "
    "SELECT r.study_id, r.n_read, coalesce(a.n_annotated, 0) AS n_annotated, coalesce(v.n_valid, 0) AS n_valid, "
    "coalesce(v.n_valid, 0) - coalesce(k.n_kept, 0) AS n_dup_dropped, coalesce(k.n_kept, 0) AS n_kept "
    "FROM r LEFT JOIN a USING (study_id) LEFT JOIN v USING (study_id) LEFT JOIN k USING (study_id)"
)

GWAS_ROW_VALIDATION_SQL = (
    "SELECT * FROM (SELECT study_id, chrom, pos, ref, alt, pval, n_total, loaded_at, "
    "list_filter([CASE WHEN n_total IS NULL OR n_total <= 0 THEN 'bad_n' END, "
    "CASE WHEN NOT coalesce(" + sq.valid_p("pval") + ", false) THEN 'bad_p' END, "
    "CASE WHEN " + sq.variant_key("chrom", "pos", "ref", "alt") + " IS NULL THEN 'no_key' END], lambda x: x IS NOT NULL) "
    "AS reasons FROM gwas_assoc) WHERE len(reasons) > 0"
)

DUPLICATE_SNP_CONFLICTS_SQL = (
    "WITH " + sq.DEDUPED_CTE + ", t AS (SELECT study_id, SNP, P, A1, A2, N, N_CASES, B, SE, EAF, count(*) AS c "
    "FROM valid GROUP BY ALL) "
    "SELECT study_id, SNP, sum(c)::BIGINT AS n_rows, count(*) AS n_versions FROM t GROUP BY study_id, SNP "
    "HAVING count(*) >= 2"
)

ALLOWLIST_COVERAGE_SQL = (
    "WITH " + sq.DEDUPED_CTE + ", s AS (SELECT DISTINCT study_id FROM gwas_assoc), "
    "n AS (SELECT count(DISTINCT SNP) AS n_list FROM hm3_snps), "
    "c AS (SELECT study_id, count(DISTINCT SNP) AS n_covered FROM munged GROUP BY study_id) "
    "SELECT s.study_id, coalesce(c.n_covered, 0) AS n_covered, n.n_list, "
    "coalesce(c.n_covered, 0) / n.n_list AS coverage FROM s LEFT JOIN c USING (study_id), n"
)

P_TO_Z_SQL = "SELECT study_id, chrom, pos, pval, " + sq.p_to_z("pval") + " AS z FROM gwas_assoc"

SIGNED_Z_SCORES_SQL = (
    "SELECT study_id, chrom, pos, beta, pval, CASE WHEN z IS NULL OR beta IS NULL OR isnan(beta) THEN NULL "
    "WHEN beta > 0 THEN z WHEN beta < 0 THEN -z ELSE 0e0 END AS signed_z FROM (SELECT *, "
    + sq.p_to_z("pval") + " AS z FROM gwas_assoc)"
)

SUMSTATS_QC_SQL = (
    "WITH " + sq.DEDUPED_CTE + " SELECT study_id, count(*) AS n_snps, avg(Z * Z) AS mean_chisq, "
    "median(Z * Z) / " + sq.CHISQ_MEDIAN + " AS lambda_gc, max(Z * Z) AS max_chisq, "
    "avg(Z * Z) < 1.02e0 AS low_mean FROM munged GROUP BY study_id"
)

STUDY_QC_REPORT_SQL = (
    "WITH " + sq.DEDUPED_CTE + ", "
    "k AS (SELECT DISTINCT " + sq.variant_key("chr_id", "position", "ref_allele", "alt_allele")
    + " AS snpid FROM variant_lookup WHERE rs_id IS NOT NULL), "
    "m AS (SELECT g.study_id, count(*) AS n_read, count(k.snpid) AS n_matched FROM gwas_assoc g "
    "LEFT JOIN k ON " + sq.GWAS_KEY + " = k.snpid GROUP BY g.study_id), "
    "q AS (SELECT study_id, count(*) AS n_kept, avg(Z * Z) AS mean_chisq, median(Z * Z) / "
    + sq.CHISQ_MEDIAN + " AS lambda_gc, max(Z * Z) AS max_chisq, avg(Z * Z) < 1.02e0 AS low_mean "
    "FROM munged GROUP BY study_id) "
    "SELECT m.study_id, m.n_read, m.n_matched, coalesce(q.n_kept, 0) AS n_kept, q.mean_chisq, q.lambda_gc, "
    "q.max_chisq, q.low_mean FROM m LEFT JOIN q USING (study_id)"
)

REPEAT_ROW_COUNTS_SQL = (
    "WITH d AS (SELECT study_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM gwas_assoc) "
    "GROUP BY study_id), r AS (SELECT study_id, count(*) AS n_rows FROM gwas_assoc GROUP BY study_id), "
    "v AS (SELECT study_id, count(*) AS n_repeated_variants FROM (SELECT study_id, chrom, pos, upper(ref), "
    "upper(alt) FROM gwas_assoc WHERE chrom IS NOT NULL AND pos IS NOT NULL AND ref IS NOT NULL AND alt IS NOT NULL "
    "GROUP BY ALL HAVING count(*) > 1) GROUP BY study_id) "
    "SELECT r.study_id, r.n_rows, d.n_distinct_rows, r.n_rows - d.n_distinct_rows AS n_exact_repeats, "
    "coalesce(v.n_repeated_variants, 0) AS n_repeated_variants FROM r JOIN d USING (study_id) "
    "LEFT JOIN v USING (study_id)"
)

LATE_ROWS_PER_STUDY_SQL = (
    "WITH f AS (SELECT study_id, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded FROM gwas_assoc "
    "GROUP BY study_id) SELECT g.study_id, f.first_loaded, f.last_loaded, count(*) AS n_rows, "
    "count(*) FILTER (WHERE g.loaded_at > f.first_loaded + INTERVAL 24 HOUR) AS n_late "
    "FROM gwas_assoc g JOIN f USING (study_id) GROUP BY g.study_id, f.first_loaded, f.last_loaded"
)


def study_qc_report_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the per-study batch QC report (rows read, matched, kept, inflation) as a table."""
    return spark.read.parquet(sinks.write_table(study_qc_rows(Tables(spark, root)), out_dir))
