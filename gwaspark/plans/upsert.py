"""Keep a munged sumstats table current as association rows keep landing.

The table holds the preferred row per (study_id, SNP) with every column the
preference order needs, partitioned by study (see ``operators.tables`` for the
append-only layout). Merging later rows re-applies the same dedupe to the old
and new rows of the touched studies only, so the table always equals munging
all rows seen so far; a rerun of a merge changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwaspark.operators import munge as mg
from gwaspark.operators.tables import merge_studies, read_table
from gwaspark.plans.munging import allowed_lookup
from gwaspark.session import work_dir
from gwaspark.sources.tables import Tables

DEFAULT_CUTOFF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
TABLE_DDL = (
    "study_id STRING, SNP STRING, P DOUBLE, A1 STRING, A2 STRING, N BIGINT, N_CASES BIGINT, "
    "B DOUBLE, SE DOUBLE, EAF DOUBLE, Z DOUBLE"
)
TABLE_COLUMNS = ["study_id", "SNP", "P", "A1", "A2", "N", "N_CASES", "B", "SE", "EAF", "Z"]


def preferred_rows(gwas: DataFrame, allowed: DataFrame) -> DataFrame:
    return mg.deduped_rows(gwas, allowed).select(*TABLE_COLUMNS)


def merge_munged(new_rows: DataFrame, table_dir: str) -> None:
    """Merge preferred rows into the table; a new row replaces a stored one only if it comes first."""
    merge_studies(new_rows.select(*TABLE_COLUMNS), table_dir, TABLE_DDL, lambda rows: mg.dedupe_by_rsid(rows))


def build_table(gwas: DataFrame, allowed: DataFrame, table_dir: str) -> None:
    merge_munged(preferred_rows(gwas, allowed), table_dir)


def munged_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as munged sumstats: ``study_id, SNP, Z, N, A1, A2``."""
    return mg.with_z(read_table(spark, table_dir, TABLE_DDL))


def upsert_job(
    spark: SparkSession, gwas: DataFrame, allowed: DataFrame, table_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Build the table from rows loaded before ``cutoff``, then merge the later and late rows."""
    when = F.lit(cutoff)
    build_table(gwas.where(F.col("loaded_at") < when), allowed, table_dir)
    merge_munged(preferred_rows(gwas.where(F.col("loaded_at") >= when), allowed), table_dir)
    return munged_view(spark, table_dir)


def upsert_munged_sumstats_query(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return upsert_job(spark, t.gwas_assoc(), allowed_lookup(t), work_dir(spark, "munged_table"))
