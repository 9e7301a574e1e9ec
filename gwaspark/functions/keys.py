"""Variant naming keys as native Column expressions.

A variant is matched across tables by ``chrom_pos_pairkey``, where the pair key
joins the two upper-cased alleles smaller-first, so the key does not depend on
which allele a file calls reference or on letter case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def allele_pair_key(allele1: ColumnOrName, allele2: ColumnOrName) -> Column:
    """``upper(a)`` and ``upper(b)`` joined by ``_``, code-point-smaller first; null if either is null.

    ``least``/``greatest`` skip nulls, so the null guard is explicit.
    """
    u1 = F.upper(_col(allele1))
    u2 = F.upper(_col(allele2))
    return F.when(u1.isNull() | u2.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.least(u1, u2), F.lit("_"), F.greatest(u1, u2))
    )


def variant_key(
    chrom: ColumnOrName, pos: ColumnOrName, allele1: ColumnOrName, allele2: ColumnOrName
) -> Column:
    """``chrom_pos_pairkey``; the position is rendered as a plain integer, any null part gives null."""
    return F.concat(
        _col(chrom),
        F.lit("_"),
        _col(pos).cast("bigint").cast("string"),
        F.lit("_"),
        allele_pair_key(allele1, allele2),
    )


def study_id_from_path(path: ColumnOrName) -> Column:
    """Last non-empty ``/`` segment of a study path, minus one trailing ``.parquet``."""
    segment = F.regexp_extract(_col(path), r"([^/]+)/*$", 1)
    return F.regexp_replace(segment, r"\.parquet$", "")


def study_from_file_name(file_name: ColumnOrName) -> Column:
    """Study name of a text sumstats file: the base name minus ``.gz``, then minus ``.sumstats``."""
    base = F.regexp_extract(_col(file_name), r"([^/]*)$", 1)
    return F.regexp_replace(F.regexp_replace(base, r"\.gz$", ""), r"\.sumstats$", "")
