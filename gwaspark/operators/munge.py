"""Munging: valid rows, one row per (study, rsID), Z scores, and the stage counts.

The rsID dedupe keeps the first row in a fixed preference order: ``N``
descending, then ``A1, A2, EAF, SE, N_CASES, B, P`` ascending, nulls last. P
comes last because preferring small P-values would inflate chi-square.
The order is defined once; batch munging, table merges and the munge stream
all apply it through the same window dedupe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.functions.normal import is_valid_p, p_to_z
from gwaspark.operators.annotate import SUMSTATS_COLUMNS, annotate_rows, gwas_key, match_lookup, to_sumstats

# (column, descending) in preference order.
PREFERENCE = [
    ("N", True),
    ("A1", False),
    ("A2", False),
    ("EAF", False),
    ("SE", False),
    ("N_CASES", False),
    ("B", False),
    ("P", False),
]
KEY = ["study_id", "SNP"]


def preference_order() -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in PREFERENCE]


def valid_filter() -> Column:
    return is_valid_p("P") & F.col("N").isNotNull() & (F.col("N") > F.lit(0))


def gwas_valid_filter() -> Column:
    """The same validity test on association columns, so it reaches the Parquet scan."""
    return is_valid_p("pval") & F.col("n_total").isNotNull() & (F.col("n_total") > F.lit(0))


def dedupe_by_rsid(rows: DataFrame) -> DataFrame:
    """Keep the preferred row per (study_id, SNP); other columns pass through unchanged.

    Few rows repeat a key, so they are sorted only once, after the shuffle. SNPs come first
    in that order, because most comparisons then end at their first letters.
    """
    w = Window.partitionBy("SNP", "study_id").orderBy(*preference_order())
    return rows.repartition("SNP", "study_id").withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def preferred_by_aggregation(rows: DataFrame) -> DataFrame:
    """The same rows as ``dedupe_by_rsid``, as an aggregation, so that a stream can keep them as state.

    ``rows`` has the preference columns and ``Z``. The smallest structure wins: each column
    follows a flag that puts nulls last, and a descending one is negated.
    """
    fields = []
    for c, descending in PREFERENCE:
        fields += [F.col(c).isNull().alias(f"no_{c}"), (-F.col(c) if descending else F.col(c)).alias(c)]
    best = rows.groupBy(*KEY).agg(F.min(F.struct(*fields, "Z")).alias("best"))
    values = [(-F.col(f"best.{c}") if descending else F.col(f"best.{c}")).alias(c) for c, descending in PREFERENCE]
    return best.select(*KEY, *values, "best.Z")


def with_z(rows: DataFrame) -> DataFrame:
    """``study_id, SNP, Z, N (double), A1, A2`` of deduped rows carrying ``Z``."""
    return rows.select("study_id", "SNP", "Z", F.col("N").cast("double").alias("N"), "A1", "A2")


def valid_annotated(gwas: DataFrame, allowlisted: DataFrame) -> DataFrame:
    """Valid annotated rows with their Z, without the exact-repeat distinct (the dedupe makes it redundant).

    Z is computed before the dedupe window, so later filters on Z read a
    column instead of having the quantile expression inlined into them.
    """
    rows = to_sumstats(match_lookup(gwas.where(gwas_valid_filter()), allowlisted, distinct=False))
    return rows.withColumn("Z", p_to_z("P"))


def deduped_rows(gwas: DataFrame, allowlisted: DataFrame) -> DataFrame:
    """The preferred valid annotated row per (study, rsID), all sumstats columns and Z."""
    return dedupe_by_rsid(valid_annotated(gwas, allowlisted))


def munge(gwas: DataFrame, allowlisted: DataFrame) -> DataFrame:
    """Munged sumstats: one row per (study_id, SNP) with its unsigned Z."""
    return with_z(deduped_rows(gwas, allowlisted))


def stage_counts(gwas: DataFrame, allowlisted: DataFrame, munged: DataFrame) -> DataFrame:
    """Per study: rows read, annotated (distinct rule), valid, dropped as repeated rsIDs, kept."""
    read = gwas.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_read"))
    annotated = (
        annotate_rows(gwas, allowlisted)
        .groupBy("study_id")
        .agg(F.count(F.lit(1)).alias("n_annotated"), F.count_if(valid_filter()).alias("n_valid"))
    )
    kept = munged.groupBy("study_id").agg(F.count(F.lit(1)).alias("n_kept"))
    zero = F.lit(0).cast("bigint")
    out = read.join(annotated, "study_id", "left").join(kept, "study_id", "left")
    return out.select(
        "study_id",
        "n_read",
        F.coalesce("n_annotated", zero).alias("n_annotated"),
        F.coalesce("n_valid", zero).alias("n_valid"),
        (F.coalesce("n_valid", zero) - F.coalesce("n_kept", zero)).alias("n_dup_dropped"),
        F.coalesce("n_kept", zero).alias("n_kept"),
    )


def duplicate_conflicts(gwas: DataFrame, allowlisted: DataFrame) -> DataFrame:
    """(study, rsID) groups of valid annotated rows holding two or more distinct value tuples."""
    rows = annotate_rows(gwas, allowlisted).where(valid_filter())
    values = [c for c in SUMSTATS_COLUMNS if c != "SNP"]
    versions = rows.groupBy(*KEY, *values).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy(*KEY)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_versions") >= 2)
    )


def allowlist_coverage(gwas: DataFrame, snp_list: DataFrame, munged: DataFrame) -> DataFrame:
    """Per study: distinct munged SNPs over the number of distinct allow-listed SNPs."""
    n_list = snp_list.select(F.count_distinct("SNP")).scalar()
    studies = gwas.select("study_id").distinct()
    covered = munged.groupBy("study_id").agg(F.count_distinct("SNP").alias("n_covered"))
    out = studies.join(covered, "study_id", "left")
    n_covered = F.coalesce("n_covered", F.lit(0).cast("bigint"))
    return out.select(
        "study_id",
        n_covered.alias("n_covered"),
        n_list.alias("n_list"),
        F.try_divide(n_covered.cast("double"), n_list).alias("coverage"),
    )


def row_validation(gwas: DataFrame) -> DataFrame:
    """Association rows with their failed checks: ``bad_n``, ``bad_p``, ``no_key`` (sorted, each once)."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("n_total").isNull() | (F.col("n_total") <= 0), F.lit("bad_n")),
            F.when(~is_valid_p("pval"), F.lit("bad_p")),
            F.when(gwas_key(gwas).isNull(), F.lit("no_key")),
        )
    )
    return gwas.select(
        "study_id", "chrom", "pos", "ref", "alt", "pval", "n_total", "loaded_at", reasons.alias("reasons")
    )


def quarantined_rows(gwas: DataFrame) -> DataFrame:
    return row_validation(gwas).where(F.size("reasons") > 0)


def valid_rows(gwas: DataFrame) -> DataFrame:
    """Association rows passing every check, all columns."""
    return gwas.where(gwas_valid_filter() & gwas_key(gwas).isNotNull())
