"""Attach rsIDs to association rows and project them to sumstats columns.

Exact repeats are removed before the join: when the association rows are
distinct and the lookup rows are distinct, each joined row is distinct too
(the row fixes its key, and the lookup row is fixed by key and rsID). So one
shuffle, on the association rows, does the whole distinct, and the join
itself can run map-side against a broadcast lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.functions.keys import allele_pair_key, variant_key
from gwaspark.sources.tables import GWAS_SCHEMA

GWAS_COLUMNS = list(GWAS_SCHEMA)

# Association column -> sumstats column; values pass through unchanged.
SUMSTATS_RENAMES = [
    ("pval", "P"),
    ("ref", "A1"),
    ("alt", "A2"),
    ("n_total", "N"),
    ("n_cases", "N_CASES"),
    ("beta", "B"),
    ("se", "SE"),
    ("eaf", "EAF"),
]
SUMSTATS_COLUMNS = ["SNP"] + [new for _, new in SUMSTATS_RENAMES]


def gwas_key(gwas: DataFrame) -> F.Column:
    return variant_key("chrom", "pos", "ref", "alt")


def with_pair_key(gwas: DataFrame) -> DataFrame:
    return gwas.select("study_id", "chrom", "pos", "ref", "alt", allele_pair_key("ref", "alt").alias("pair_key"))


def with_variant_key(gwas: DataFrame) -> DataFrame:
    return gwas.select("study_id", "chrom", "pos", "ref", "alt", gwas_key(gwas).alias("snpid"))


def match_lookup(gwas: DataFrame, lookup: DataFrame, distinct: bool = True) -> DataFrame:
    """Inner join of association rows with lookup rows on the variant key.

    Output: all association columns plus the lookup's columns other than
    ``snpid``. With ``distinct`` exact repeat rows collapse first.
    """
    rows = gwas.select(*GWAS_COLUMNS)
    if distinct:
        rows = rows.distinct()
    keyed = rows.withColumn("snpid", gwas_key(rows)).where(F.col("snpid").isNotNull())
    return keyed.join(lookup, "snpid", "inner").drop("snpid")


def to_sumstats(joined: DataFrame, with_study: bool = True) -> DataFrame:
    """Rename to ``SNP P A1 A2 N N_CASES B SE EAF``, dropping rows without an rsID."""
    cols = [F.col("rs_id").alias("SNP")] + [F.col(old).alias(new) for old, new in SUMSTATS_RENAMES]
    if with_study:
        cols = [F.col("study_id")] + cols
    return joined.where(F.col("rs_id").isNotNull()).select(*cols)


def annotate_rows(gwas: DataFrame, allowlisted: DataFrame) -> DataFrame:
    """Annotated rows of every study: one per distinct (association row, allow-listed rsID)."""
    return to_sumstats(match_lookup(gwas, allowlisted))


def annotate_one_study(gwas: DataFrame, keyed: DataFrame, study: str) -> DataFrame:
    """One study's rows named through the full keyed lookup (build-37 columns kept for the distinct)."""
    rows = gwas.where(F.col("study_id") == F.lit(study))
    return to_sumstats(match_lookup(rows, keyed), with_study=False)


def rsid_match_rate(gwas: DataFrame, keys_with_rsid: DataFrame) -> DataFrame:
    """Per study: rows, rows whose key has a lookup row with an rsID, and their share."""
    keyed = gwas.select("study_id", gwas_key(gwas).alias("snpid"))
    flagged = keyed.join(keys_with_rsid.withColumn("_hit", F.lit(True)), "snpid", "left")
    return (
        flagged.groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_hit").isNotNull()).alias("n_matched"),
        )
        .select(
            "study_id",
            "n_rows",
            "n_matched",
            F.try_divide(F.col("n_matched").cast("double"), F.col("n_rows")).alias("match_rate"),
        )
    )


def unmatched_rows(gwas: DataFrame, all_keys: DataFrame) -> DataFrame:
    """Association rows that cannot be named: ``no_key`` (null key) or ``no_match`` (key not in the index)."""
    rows = gwas.select(*GWAS_COLUMNS)
    keyed = rows.withColumn("snpid", gwas_key(rows))
    no_key = keyed.where(F.col("snpid").isNull()).drop("snpid").withColumn("reason", F.lit("no_key"))
    no_match = (
        keyed.where(F.col("snpid").isNotNull())
        .join(all_keys, "snpid", "left_anti")
        .drop("snpid")
        .withColumn("reason", F.lit("no_match"))
    )
    return no_key.unionByName(no_match)
