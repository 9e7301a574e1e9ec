"""Keyed variant lookups: the variant index turned into ``snpid -> rsID`` tables.

The allow-listed lookup is built once per job and reused by every study. It is
bounded by the allow-list (about a million rsIDs), so after a counted size
check it is broadcast and the association rows are matched without being
shuffled; beyond the bound the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.functions.keys import variant_key
from gwaspark.session import broadcast_if_small

# Largest lookup broadcast to every task (rows); about 100 bytes each.
BROADCAST_MAX_ROWS = 2_000_000


def index_key(variant_index: DataFrame) -> F.Column:
    return variant_key("chr_id", "position", "ref_allele", "alt_allele")


def keyed_lookup(variant_index: DataFrame) -> DataFrame:
    """Distinct ``(snpid, rs_id, chr_id_b37, position_b37)``; null keys dropped, null rsIDs kept."""
    return (
        variant_index.select(
            index_key(variant_index).alias("snpid"), "rs_id", "chr_id_b37", "position_b37"
        )
        .where(F.col("snpid").isNotNull())
        .distinct()
    )


def allowlisted_lookup(variant_index: DataFrame, snp_list: DataFrame) -> DataFrame:
    """Distinct ``(rs_id, snpid)`` pairs whose rsID is on the allow-list (exact match)."""
    allow = snp_list.select(F.col("SNP").alias("rs_id"))
    return (
        variant_index.select("rs_id", index_key(variant_index).alias("snpid"))
        .where(F.col("snpid").isNotNull() & F.col("rs_id").isNotNull())
        .join(allow, "rs_id", "left_semi")
        .distinct()
    )


def lookup_keys(variant_index: DataFrame, require_rsid: bool) -> DataFrame:
    """Distinct variant keys of the index, optionally only those carrying an rsID."""
    rows = variant_index.select(index_key(variant_index).alias("snpid"), "rs_id").where(
        F.col("snpid").isNotNull()
    )
    if require_rsid:
        rows = rows.where(F.col("rs_id").isNotNull())
    return rows.select("snpid").distinct()


def multi_rsid_keys(variant_index: DataFrame) -> DataFrame:
    """Variant keys with two or more distinct rsIDs, which make annotated rows fan out."""
    return (
        variant_index.select(index_key(variant_index).alias("snpid"), "rs_id")
        .where(F.col("snpid").isNotNull() & F.col("rs_id").isNotNull())
        .groupBy("snpid")
        .agg(F.array_sort(F.collect_set("rs_id")).alias("rs_ids"))
        .where(F.size("rs_ids") >= 2)
        .select("snpid", F.size("rs_ids").cast("bigint").alias("n_rsids"), "rs_ids")
    )


def sized_for_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Store ``lookup`` once and hint a broadcast if its counted size is within ``max_rows``.

    The stored copy cuts the lineage, so the count and every later join read
    the same rows instead of rebuilding the lookup.
    """
    return broadcast_if_small(lookup, "lookup", max_rows)
