"""LD score regression results against a brute-force NumPy version.

The NumPy side re-derives everything from the regression rows: block
assignment by sorting, the iteratively reweighted fits, and every
leave-one-block-out estimate by an explicit refit without that block.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from gwaspark.operators import partitioned as pt
from gwaspark.operators import regression_input as ri
from gwaspark.plans import heritability as H
from gwaspark.sources.tables import Tables

CUTOFF = 30.0


def weights(h, a, x, w_ld):
    return 1.0 / (np.maximum(w_ld, 1.0) * (max(a, 0.001) + min(max(h, 0.0), 1.0) * x) ** 2)


def wls(X, y, w):
    sw = np.sqrt(w)
    return np.linalg.lstsq(X * sw[:, None], y * sw, rcond=None)[0]


def blocks_of(df, n_blocks=200):
    df = df.sort_values(["CHR", "BP", "SNP"]).reset_index(drop=True)
    n = len(df)
    b = min(n, n_blocks)
    df["block"] = (np.arange(n) * b) // n
    return df, b


def free_fits(x, y, w_ld, sel):
    h = (y[sel].mean() - 1) / x[sel].mean()
    a = 1.0
    X = np.column_stack([np.ones_like(x), x])
    for _ in range(3):
        w = weights(h, a, x, w_ld)
        w_used = w
        a, h = wls(X[sel], y[sel], w[sel])
    return h, a, w_used


def fixed_fits(x, y, w_ld, a, h0):
    h = h0
    for _ in range(3):
        w = weights(h, a, x, w_ld)
        w_used = w
        h = np.sum(w * x * (y - a)) / np.sum(w * x * x)
    return h, w_used


def jk_se(values):
    values = np.asarray(values)
    return math.sqrt((len(values) - 1) * values.var())


def two_step_numpy(df):
    df, b = blocks_of(df)
    x = (df.N * df.l / df.M).to_numpy()
    y = (df.Z**2).to_numpy()
    w_ld = df.w_ld.to_numpy()
    blk = df.block.to_numpy()
    sel = y < CUTOFF
    _, a1, w1 = free_fits(x, y, w_ld, sel)
    h2, w2 = fixed_fits(x, y, w_ld, a1, (y.mean() - 1) / x.mean())
    X = np.column_stack([np.ones_like(x), x])
    a_del, h_del = [], []
    for k in range(b):
        keep = blk != k
        s = keep & sel
        a_b = wls(X[s], y[s], w1[s])[0]
        m = keep
        h_b = np.sum(w2[m] * x[m] * (y[m] - a_b)) / np.sum(w2[m] * x[m] ** 2)
        a_del.append(a_b)
        h_del.append(h_b)
    return dict(n_snps=len(df), h2=h2, h2_se=jk_se(h_del), intercept=a1, intercept_se=jk_se(a_del))


@pytest.fixture(scope="module")
def single_rows(spark, sf001):
    t = Tables(spark, sf001)
    rows = H.assembled(t, H.text_sumstats(t), H.SINGLE)
    pdf = H.single_score_rows(rows).select("study", "SNP", "CHR", "BP", "Z", "N", "w_ld", "l", "M").toPandas()
    return rows, pdf


def test_blocks_match_sorting(spark, sf001):
    t = Tables(spark, sf001)
    rows = H.assembled(t, H.text_sumstats(t))
    got = ri.jackknife_blocks(rows).select("study", "SNP", "block").toPandas()
    pdf = rows.select("study", "SNP", "CHR", "BP").toPandas()
    for study, g in pdf.groupby("study"):
        expected, _ = blocks_of(g.copy())
        mine = got[got.study == study].set_index("SNP").block
        assert (expected.set_index("SNP").block.sort_index() == mine.sort_index()).all()


def test_two_step_matches_brute_force(single_rows):
    rows, pdf = single_rows
    got = {r.study: r for r in H.estimate_h2(rows).summary.collect()}
    assert set(got) == set(pdf.study)
    for study, g in pdf.groupby("study"):
        exp = two_step_numpy(g.copy())
        r = got[study]
        assert r.n_snps == exp["n_snps"]
        for k in ["h2", "h2_se", "intercept", "intercept_se"]:
            assert math.isclose(getattr(r, k), exp[k], rel_tol=1e-6, abs_tol=1e-12), (study, k, getattr(r, k), exp[k])


def test_free_intercept_matches_brute_force(single_rows):
    rows, pdf = single_rows
    got = {r.study: r for r in H.estimate_h2(rows, estimator="free").summary.collect()}
    for study, g in pdf.groupby("study"):
        g, b = blocks_of(g.copy())
        x = (g.N * g.l / g.M).to_numpy()
        y = (g.Z**2).to_numpy()
        sel = np.ones_like(y, dtype=bool)
        h, a, w = free_fits(x, y, g.w_ld.to_numpy(), sel)
        X = np.column_stack([np.ones_like(x), x])
        dels = [wls(X[g.block.to_numpy() != k], y[g.block.to_numpy() != k], w[g.block.to_numpy() != k]) for k in range(b)]
        r = got[study]
        assert math.isclose(r.h2, h, rel_tol=1e-6)
        assert math.isclose(r.intercept, a, rel_tol=1e-6)
        assert math.isclose(r.h2_se, jk_se([d[1] for d in dels]), rel_tol=1e-6)
        assert math.isclose(r.intercept_se, jk_se([d[0] for d in dels]), rel_tol=1e-6)


def test_noise_free_line_is_recovered(spark):
    # Made-up rows: chi-square exactly 1.05 + 0.3 x, so every fit is exact.
    rows = []
    for i in range(400):
        l = 1.0 + (i % 37)
        n = 10_000.0 + 10 * (i % 11)
        x = n * l / 1_000.0
        rows.append(("s", f"rs{i}", 1 + i % 3, 1000 + i, math.sqrt(1.05 + 0.3 * x), n, 1.0 + l / 2, ["base"], [l], [1_000.0]))
    df = spark.createDataFrame(
        rows, "study string, SNP string, CHR int, BP bigint, Z double, N double, w_ld double, annots array<string>, ld array<double>, m array<double>"
    )
    r = H.estimate_h2(df, estimator="free").summary.collect()[0]
    assert math.isclose(r.h2, 0.3, rel_tol=1e-9) and math.isclose(r.intercept, 1.05, rel_tol=1e-9)
    assert r.h2_se < 1e-9 and r.intercept_se < 1e-9


def test_fixed_intercept_with_two_step_is_rejected(single_rows):
    rows, _ = single_rows
    with pytest.raises(ValueError):
        H.estimate_h2(rows, intercept=1.0, two_step=30.0)


def test_partitioned_matches_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    rows = H.assembled(t, H.text_sumstats(t))
    fit = H.fit_partitioned(rows)
    got = {(r.study, r.annot): r for r in fit.estimates().collect()}
    capped = fit.capped.toPandas()
    for study, g in capped.groupby("study"):
        g = g.sort_values(["CHR", "BP", "SNP"]).reset_index(drop=True)
        ld = np.stack(g.ld.to_numpy())
        m = np.asarray(g.m.iloc[0])
        sm = m.sum()
        Xc = ld * g.N.to_numpy()[:, None] / sm
        x = Xc.sum(axis=1)
        y = (g.Z**2).to_numpy()
        h0 = (y.mean() - 1) / x.mean()
        w = weights(h0, 1.0, x, g.w_ld.to_numpy())
        X = np.column_stack([np.ones(len(g)), Xc])
        tau = wls(X, y, w)[1:] / sm
        blk = g.block.to_numpy()
        dels = np.array([wls(X[blk != k], y[blk != k], w[blk != k])[1:] / sm for k in range(blk.max() + 1)])
        for c, name in enumerate(g.annots.iloc[0]):
            r = got[(study, name)]
            assert math.isclose(r.tau, tau[c], rel_tol=1e-6), (study, name)
            assert math.isclose(r.tau_se, jk_se(dels[:, c]), rel_tol=1e-6), (study, name)
            assert math.isclose(r.h2_annot, tau[c] * m[c], rel_tol=1e-6)


def test_jackknife_cov_diagonal_is_tau_se_squared(spark, sf001):
    t = Tables(spark, sf001)
    fit = H.fit_partitioned(H.assembled(t, H.text_sumstats(t)))
    se = {(r.study, r.annot): r.tau_se for r in fit.estimates().collect()}
    cov = {(r.study, r.annot_i, r.annot_j): r.cov for r in pt.jackknife_cov(fit.solved, fit.terms).collect()}
    for (study, a), s in se.items():
        assert math.isclose(cov[(study, a, a)], s * s, rel_tol=1e-9)
    for (study, a, b), v in cov.items():
        assert math.isclose(v, cov[(study, b, a)], rel_tol=1e-12, abs_tol=1e-30)


def test_total_deletes_give_h2_se(spark, sf001):
    summary = {r.study: r for r in H.h2_summary_query(spark, sf001).collect()}
    deletes = H.h2_total_delete_query(spark, sf001).toPandas()
    for study, g in deletes.groupby("study"):
        assert math.isclose(jk_se(g.h2_delete.to_numpy()), summary[study].h2_se, rel_tol=1e-9)


def test_file_log_accounts_for_every_line(spark, sf001):
    log = H.sumstats_file_log_query(spark, sf001).toPandas()
    kept = H.read_sumstats_files_query(spark, sf001).count()
    assert int((log.n_read - log.n_incomplete - log.n_repeated).sum()) == kept


def test_enrichment_matches_numpy(spark, sf001):
    t = Tables(spark, sf001)
    fit = H.fit_partitioned(H.assembled(t, H.text_sumstats(t)))
    overlap = pt.annot_overlap(t.snp_annot()).toPandas()
    o = {(r.annot_i, r.annot_j): r.n_overlap for r in overlap.itertuples()}
    m_tot = int(overlap.n_total.iloc[0])
    coefs = fit.coefs.toPandas()
    got = {(r.study, r.annot): r for r in pt.overlap_enrichment(fit.coefs, fit.terms, pt.annot_overlap(t.snp_annot())).collect()}
    for study, g in coefs.groupby("study"):
        names = list(g[g.block < 0].sort_values("pos").annot)
        keep_d = [d for d in names if o[(d, d)] > 0]

        def props(rows):
            h2 = dict(zip(rows.annot, rows.h2_annot))
            total = sum(h2.values())
            return {c: sum(o[(c, d)] / o[(d, d)] * h2[d] for d in keep_d) / total for c in names}

        full = props(g[g.block < 0])
        per_block = [props(b) for _, b in g[g.block >= 0].groupby("block")]
        for c in names:
            r = got[(study, c)]
            prop_snps = o[(c, c)] / m_tot
            assert math.isclose(r.prop_snps, prop_snps, rel_tol=1e-12)
            assert math.isclose(r.prop_h2, full[c], rel_tol=1e-9)
            assert math.isclose(r.enrichment, full[c] / prop_snps, rel_tol=1e-9)
            assert math.isclose(r.prop_h2_se, jk_se([p[c] for p in per_block]), rel_tol=1e-6)
