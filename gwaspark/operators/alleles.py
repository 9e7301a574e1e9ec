"""Align Z scores to a list's alleles, so that signs agree between studies.

A Z score's sign depends on which allele a file counts. A row may give the
listed alleles as they are, exchanged, on the other strand, or both. The pairs
A/T and C/G read the same on both strands, so rows with them are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = ["A", "C", "G", "T"]


def complement(allele: Column) -> Column:
    return F.translate(allele, "ACGT", "TGCA")


def listed_alleles(snp_list: DataFrame) -> DataFrame:
    """One row per listed SNP: its upper-cased alleles and in how many versions the list gives them."""
    versions = snp_list.select("SNP", F.upper("A1").alias("list_1"), F.upper("A2").alias("list_2")).distinct()
    first = [F.first(c).alias(c) for c in ("list_1", "list_2")]
    return versions.where("SNP is not null").groupBy("SNP").agg(*first, F.count("*").alias("versions"))


def classify(rows: DataFrame, snp_list: DataFrame) -> DataFrame:
    """``rows`` with the listed alleles and either their ``alignment`` or the ``reason`` to drop them.

    Reasons, in this order: ``not_listed``, ``several_listed`` (the list gives the SNP
    different alleles), ``not_snp`` (not two different letters of A, C, G and T),
    ``ambiguous`` (A/T or C/G) and ``other_alleles``.
    """
    joined = rows.join(listed_alleles(snp_list), "SNP", "left")
    one, two = F.upper("A1"), F.upper("A2")
    same = lambda a, b: (a == F.col("list_1")) & (b == F.col("list_2"))
    alignment = (
        F.when(same(one, two), "same")
        .when(same(two, one), "swapped")
        .when(same(complement(one), complement(two)), "strand")
        .when(same(complement(two), complement(one)), "strand_swapped")
    )
    letters = F.coalesce(one.isin(LETTERS) & two.isin(LETTERS) & (one != two), F.lit(False))
    reason = (
        F.when(F.col("versions").isNull(), "not_listed")
        .when(F.col("versions") > 1, "several_listed")
        .when(~letters, "not_snp")
        .when(one == complement(two), "ambiguous")
        .when(alignment.isNull(), "other_alleles")
    )
    return joined.withColumns({"reason": reason, "alignment": F.when(reason.isNull(), alignment)}).drop("versions")


def aligned(classified: DataFrame) -> DataFrame:
    """``study, SNP, Z, N, A1, A2, alignment`` of the usable rows; Z is for the listed A1."""
    turned = F.col("alignment").isin("swapped", "strand_swapped")
    return classified.where("alignment is not null").select(
        "study", "SNP", F.when(turned, -F.col("Z")).otherwise(F.col("Z")).alias("Z"), "N",
        F.col("list_1").alias("A1"), F.col("list_2").alias("A2"), "alignment",
    )


def drop_log(classified: DataFrame) -> DataFrame:
    """Per file and reason, how many rows were dropped for their alleles."""
    return classified.where("reason is not null").groupBy("file_name", "reason").agg(F.count("*").alias("n_dropped"))
