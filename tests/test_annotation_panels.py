"""Fits over panels of any number of annotations, and condition numbers, against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from gwaspark.operators import partitioned as pt
from gwaspark.operators import regression_input as ri
from gwaspark.plans import heritability as H
from gwaspark.sources.tables import scan_ld_scores

RNG = np.random.default_rng(11)


@pytest.mark.parametrize("n_annots", [1, 6, 60])
def test_any_number_of_annotations(spark, tmp_path, n_annots):
    n, names = 900, [f"peaks-{i}.bed" for i in range(n_annots)]
    scores = RNG.uniform(1, 50, (n, n_annots))
    panel = [(f"rs{i}", 1, i, 0.5, *map(float, scores[i])) for i in range(n)]
    spark.createDataFrame(panel, ["SNP", "CHR", "BP", "CM", *names]).write.parquet(f"{tmp_path}/ld.parquet")
    z, m = RNG.normal(0, 1.4, n), {a: 100.0 + i for i, a in enumerate(names)}
    sumstats = spark.createDataFrame([("s", f"rs{i}", float(z[i]), 5000.0) for i in range(n)], "study string, SNP string, Z double, N double")
    weights = spark.createDataFrame([(f"rs{i}", 1.0) for i in range(n)], "SNP string, w_ld double")
    counts = spark.createDataFrame([(a, 1, x) for a, x in m.items()], "annot string, chrom int, m double")
    rows = ri.assemble(sumstats, scan_ld_scores(spark, f"{tmp_path}/ld.parquet"), weights, counts)
    got = {r.annot: r for r in H.fit_partitioned(rows, n_blocks=20).estimates().collect()}

    sm, y = sum(m.values()), z**2
    x = scores * 5000 / sm
    h0 = min(max((y.mean() - 1) / x.sum(axis=1).mean(), 0), 1)
    root = 1 / (1 + h0 * x.sum(axis=1))
    design, block = np.column_stack([np.ones(n), x]), np.arange(n) * 20 // n
    fit = lambda keep: np.linalg.lstsq(design[keep] * root[keep, None], y[keep] * root[keep], rcond=None)[0][1:] / sm
    full, deleted = fit(np.ones(n, bool)), np.array([fit(block != b) for b in range(20)])
    assert [got[a].tau for a in names] == pytest.approx(full.tolist(), rel=1e-6)
    assert [got[a].tau_se for a in names] == pytest.approx(np.sqrt(19 * deleted.var(axis=0)).tolist(), rel=1e-6)


def test_overlap_of_a_wide_panel(spark):
    member = RNG.integers(0, 2, (500, 40))
    table = spark.createDataFrame([(f"rs{i}", 1, i, *map(int, member[i])) for i in range(500)], ["SNP", "CHR", "BP", *[f"a.{j}" for j in range(40)]])
    got = {(r.annot_i, r.annot_j): (r.n_overlap, r.n_total) for r in pt.annot_overlap(table.repartition(4)).collect()}
    shared = member.T @ member
    assert got == {(f"a.{i}", f"a.{j}"): (shared[i, j], 500) for i in range(40) for j in range(40)}


def test_condition_numbers_up_to_exact_dependence(spark):
    """Made-up scores with known singular values, exactly dependent ones, and a study without any."""
    rows, expected = [], {}
    for power in (0, 4, 7.8, 12):
        left, right = np.linalg.qr(RNG.normal(size=(400, 3)))[0], np.linalg.qr(RNG.normal(size=(3, 3)))[0]
        scores = left * [10.0**power, 10.0 ** (power / 2), 1.0] @ right.T
        expected[f"p{power}"] = 10.0**power
        rows += [(f"p{power}", ["a", "b", "c"], s.tolist()) for s in scores]
    one = RNG.uniform(1, 9, 300)
    rows += [("dependent", ["a", "b"], [float(v), 3 * float(v)]) for v in one] + [("few", ["a", "b"], [1.0, 2.0]), ("none", [], [])]
    table = spark.createDataFrame(rows, "study string, annots array<string>, ld array<double>").repartition(5)
    got = {r.study: r for r in pt.ld_condition_numbers(table).collect()}
    for study, ratio in expected.items():
        assert got[study].condition_number == pytest.approx(ratio, rel=0.01) and got[study].flagged == (ratio > 1e5)
    assert [got[s].condition_number for s in ("dependent", "few", "none")] == [None] * 3 and got["none"].n_annots == 0


def test_covariance_is_null_where_a_refit_has_no_value(spark):
    rows = [("s", f"rs{i}", 1, i, float(RNG.normal()), 1000.0, 1.0, ["a", "b"], [float(RNG.uniform(1, 9)), 5.0 * (i == 7)], [50.0, 50.0]) for i in range(60)]
    ddl = "study string, SNP string, CHR int, BP long, Z double, N double, w_ld double, annots array<string>, ld array<double>, m array<double>"
    fit = H.fit_partitioned(spark.createDataFrame(rows, ddl), n_blocks=10)
    errors = {r.annot: r.tau_se for r in fit.estimates().collect()}
    cov = {(r.annot_i, r.annot_j): r.cov for r in pt.jackknife_cov(fit.solved, fit.terms).collect()}
    assert errors == {"a": None, "b": None} and set(cov.values()) == {None}
