"""Independent significant loci of each study by greedy clumping.

The strongest association leads a locus and takes every row within a distance
of it; the strongest row left leads the next one. Neighbouring significant
positions that are farther apart than this distance can't share a locus, so
each chromosome is cut there and the pieces are clumped in parallel. Only the
best row of each position takes part, which leaves out repeats early.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

P_THRESHOLD = 5e-8
DISTANCE = 500_000
LOCI_DDL = (
    "study_id string, chrom string, pos long, ref string, alt string, pval double, first_pos long, last_pos long, n_positions long"
)


def best_by_position(gwas: DataFrame, p_threshold: float) -> DataFrame:
    """Per study and significant position: the row with the smallest P, then ref, then alt (nulls last)."""
    rows = gwas.where((F.col("pval") > 0) & (F.col("pval") <= p_threshold) & F.col("pos").isNotNull())
    order = F.struct("pval", F.col("ref").isNull().alias("no_ref"), "ref", F.col("alt").isNull().alias("no_alt"), "alt")
    return rows.groupBy("study_id", "chrom", "pos").agg(F.min(order).alias("best")).select("study_id", "chrom", "pos", "best.*")


def _clump(distance: int):
    def clump(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos", ignore_index=True)
        pos = pdf["pos"].to_numpy()
        start, end = np.searchsorted(pos, pos - distance), np.searchsorted(pos, pos + distance, "right")
        free, leads, taken = np.ones(len(pos), bool), [], []
        # A stable sort keeps the smaller position first among equal P-values.
        for i in np.argsort(pdf["pval"].to_numpy(), kind="stable"):
            if free[i]:
                rows = start[i] + np.flatnonzero(free[start[i] : end[i]])
                free[rows] = False
                leads.append(i)
                taken.append((pos[rows[0]], pos[rows[-1]], len(rows)))
        spans = pd.DataFrame(taken, columns=["first_pos", "last_pos", "n_positions"])
        return pd.concat([pdf.loc[leads, ["study_id", "chrom", "pos", "ref", "alt", "pval"]].reset_index(drop=True), spans], axis=1)

    return clump


def significant_loci(gwas: DataFrame, p_threshold: float = P_THRESHOLD, distance: int = DISTANCE) -> DataFrame:
    """One row per locus: its lead variant, the span of the positions that it took, and their number."""
    best = best_by_position(gwas, p_threshold)
    ordered = Window.partitionBy("study_id", "chrom").orderBy("pos")
    apart = F.coalesce(F.col("pos") - F.lag("pos").over(ordered) > distance, F.lit(True))
    pieces = best.withColumn("_apart", apart.cast("int")).withColumn("piece", F.sum("_apart").over(ordered))
    return pieces.groupBy("study_id", "chrom", "piece").applyInPandas(_clump(distance), LOCI_DDL)
