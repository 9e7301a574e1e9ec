"""Clumping, allele alignment and the split over chromosomes against brute-force versions."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from gwaspark.operators import alleles as al
from gwaspark.operators.by_chromosome import h2_by_chromosome
from gwaspark.operators.loci import significant_loci
from gwaspark.plans import heritability as H


def serial_loci(rows: list[tuple], distance: int = 500_000) -> list[tuple]:
    """One locus after the other over all rows, quadratic."""
    left, out = {r for r in rows if r[5] and 0 < r[5] <= 5e-8}, []
    while left:
        lead = min(left, key=lambda r: (r[5], r[2], r[3] is None, r[3] or "", r[4] is None, r[4] or ""))
        taken = {r for r in left if r[:2] == lead[:2] and abs(r[2] - lead[2]) <= distance}
        pos = {r[2] for r in taken}
        out.append((*lead, min(pos), max(pos), len(pos)))
        left -= taken
    return sorted(out, key=repr)


def test_loci_equal_serial_clumping_with_ties(spark):
    random = np.random.default_rng(3)
    rows = [
        (f"s{random.integers(3)}", str(random.integers(1, 3)), int(random.integers(0, 60)) * 100_000,
         random.choice(["A", "C", None]), random.choice(["G", None]), float(random.choice([1e-9, 1e-10, 5e-8, 6e-8, 0.0, 1e-300])))
        for _ in range(900)
    ]
    rows = [tuple(None if v is None else str(v) if isinstance(v, str) else v for v in r) for r in rows]
    table = spark.createDataFrame(rows * 2, "study_id string, chrom string, pos long, ref string, alt string, pval double")
    assert sorted(map(tuple, significant_loci(table).collect()), key=repr) == serial_loci(rows)


def test_every_alignment_and_reason(spark):
    """Made-up alleles: all pairs against one listed pair, in both cases."""
    other = {"A": "T", "C": "G", "G": "C", "T": "A"}
    kinds = ["A", "c", "G", "t", "AG", "N", "-"]
    rows = [("f", f"{a}{b}", "rs1", a, b, 2.0, 5.0, "s") for a, b in itertools.product(kinds, kinds)]
    rows += [("f", "-", snp, "A", "G", 2.0, 5.0, "s") for snp in ("rs2", "rs3")]
    table = spark.createDataFrame(rows, "file_name string, tag string, SNP string, A1 string, A2 string, Z double, N double, study string")
    listed = spark.createDataFrame([("rs1", "a", "G"), ("rs1", "A", "g"), ("rs2", "A", "G"), ("rs2", "G", "A")], "SNP string, A1 string, A2 string")
    classified = al.classify(table, listed)
    for r in classified.collect():
        a, b = r.A1.upper(), r.A2.upper()
        if r.SNP != "rs1":
            expected = (None, {"rs2": "several_listed", "rs3": "not_listed"}[r.SNP])
        elif a not in other or b not in other or a == b:
            expected = (None, "not_snp")
        elif other[a] == b:
            expected = (None, "ambiguous")
        else:
            found = {("A", "G"): "same", ("G", "A"): "swapped", ("T", "C"): "strand", ("C", "T"): "strand_swapped"}.get((a, b))
            expected = (found, None if found else "other_alleles")
        assert (r.alignment, r.reason) == expected
    signs = {r.alignment: (r.Z, r.A1, r.A2) for r in al.aligned(classified).collect()}
    assert signs == {"same": (2.0, "A", "G"), "swapped": (-2.0, "A", "G"), "strand": (2.0, "A", "G"), "strand_swapped": (-2.0, "A", "G")}
    assert {r.reason: r.n_dropped for r in al.drop_log(classified).collect()}["several_listed"] == 1


def test_text_files_need_their_alleles(spark):
    lines = {"x/one.sumstats": ["SNP\tZ\tN", "rs1\t1\t5"], "two.sumstats.gz": ["A2\tSNP\tA1\tZ\tN", "G\trs1\tNA\t3\t5", "G\trs1\tA\t4\t5\r", "A\trs1\tG\t9\t5", "A\trs2\tG\t7\t8"]}
    table = spark.createDataFrame([(f, i, x) for f, text in lines.items() for i, x in enumerate(text)], "file_name string, line_no long, line string")
    rows, rejects, _ = H.parse_sumstats(table, ("A1", "A2"))
    assert {tuple(r) for r in rows.collect()} == {("two", "rs1", 4.0, 5.0, "two.sumstats.gz", "A", "G"), ("two", "rs2", 7.0, 8.0, "two.sumstats.gz", "G", "A")}
    assert [(r.file_name, r.reason) for r in rejects.collect()] == [("x/one.sumstats", "missing_column")]


def dense_chromosomes(rows: pd.DataFrame, m: dict[int, float]) -> dict[int, tuple[float, float]]:
    """The same split with a full design matrix and every refit made anew."""
    chroms = sorted(rows.CHR.unique())
    sm = sum(m[c] for c in chroms)
    total, y = (rows.N * rows.l / sm).to_numpy(), (rows.Z**2).to_numpy()
    h0 = min(max((y.mean() - 1) / total.mean(), 0), 1)
    w = 1 / (np.maximum(rows.w_ld.to_numpy(), 1) * (1 + h0 * total) ** 2)
    design = np.column_stack([np.ones(len(rows)), *[np.where(rows.CHR == c, total, 0) for c in chroms]])

    def fit(keep):
        a = design[keep] * np.sqrt(w[keep])[:, None]
        found, _, rank, _ = np.linalg.lstsq(a, y[keep] * np.sqrt(w[keep]), rcond=None)
        return found[1:] if rank == a.shape[1] else np.full(len(chroms), np.nan)

    full, block = fit(np.ones(len(rows), bool)), rows.block.to_numpy()
    deleted = np.array([fit(block != b) for b in np.unique(block)])
    error = np.sqrt((len(deleted) - 1) * deleted.var(axis=0))
    return {c: (full[i] * m[c] / sm, error[i] * m[c] / sm) for i, c in enumerate(chroms)}


def test_chromosome_split_equals_a_dense_fit(spark):
    random, rows = np.random.default_rng(5), []
    # In "block" one jackknife block holds a whole chromosome; in "same" one chromosome has a single score.
    for study, sizes in {"even": [40, 30, 50], "block": [40, 4, 60], "one": [30], "same": [30, 20]}.items():
        at = 0
        for chrom, size in enumerate(sizes, 1):
            for _ in range(size):
                score = 3.0 if (study, chrom) == ("same", 2) else float(random.uniform(1, 50))
                rows.append((study, at // 10 if study != "block" or chrom != 2 else 100, chrom, float(random.normal(0, 1.5)), 1000.0 + at, score, float(random.uniform(0.5, 3))))
                at += 1
    names = ["study", "block", "CHR", "Z", "N", "l", "w_ld"]
    table, m = pd.DataFrame(rows, columns=names), {1: 900.0, 2: 500.0, 3: 700.0}
    spark_rows = spark.createDataFrame(rows, "study string, block int, CHR int, Z double, N double, l double, w_ld double")
    got = h2_by_chromosome(spark_rows, spark.createDataFrame(list(m.items()), "CHR int, m double")).toPandas()
    for study, part in table.groupby("study"):
        for chrom, expected in dense_chromosomes(part, m).items():
            row = got[(got.study == study) & (got.chrom == chrom)].iloc[0]
            assert (row.h2_chrom, row.h2_chrom_se) == pytest.approx(expected, rel=1e-7, nan_ok=True)
            assert row.n_snps == (part.CHR == chrom).sum() and row.m_share == m[chrom] / sum(m[c] for c in part.CHR.unique())
    assert got[got.study == "block"].h2_chrom_se.isna().all() and got[got.study == "block"].h2_chrom.notna().all()
