"""Remaining heritability outputs against NumPy, the standard library, or each other."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwaspark.operators.ld_regression import regression_weight
from gwaspark.plans import heritability as H
from gwaspark.plans import munging as M
from gwaspark.sources.tables import Tables
from test_regression_numpy import blocks_of, fixed_fits, free_fits, jk_se, weights


@pytest.fixture(scope="module")
def single(spark, sf001):
    t = Tables(spark, sf001)
    rows = H.assembled(t, H.text_sumstats(t), H.SINGLE)
    pdf = H.single_score_rows(rows).select("study", "SNP", "CHR", "BP", "Z", "N", "w_ld", "l", "M").toPandas()
    return pdf


def test_condition_number_matches_numpy(spark, sf001):
    got = {r.study: r for r in H.ld_condition_number_query(spark, sf001).collect()}
    t = Tables(spark, sf001)
    pdf = H.assembled(t, H.text_sumstats(t)).select("study", "ld").toPandas()
    for study, g in pdf.groupby("study"):
        L = np.stack(g.ld.to_numpy())
        eig = np.linalg.eigvalsh(L.T @ L)
        assert got[study].n_annots == L.shape[1]
        assert math.isclose(got[study].condition_number, math.sqrt(eig.max() / eig.min()), rel_tol=1e-6)
        assert got[study].flagged == (got[study].condition_number > 1e5)


def test_lambda_gc_approx_is_within_its_rank_bound(spark, sf001):
    approx = {r.study_id: r for r in M.lambda_gc_approx_query(spark, sf001).collect()}
    munged = M.munge_studies_query(spark, sf001).select("study_id", "Z").toPandas()
    for study, g in munged.groupby("study_id"):
        chisq = np.sort(g.Z.to_numpy() ** 2)
        n = len(chisq)
        q = approx[study].lambda_gc_approx * 0.4549
        ranks = [r + 1 for r in range(n) if math.isclose(chisq[r], q, rel_tol=1e-12)]
        assert approx[study].n_snps == n
        assert any(abs(r - (n + 1) / 2) <= 0.01 * n + 1 for r in ranks)


def test_regression_weights_are_fit_two_weights(spark, sf001, single):
    got = H.regression_weights_query(spark, sf001).toPandas().set_index(["study", "SNP"]).weight
    for study, g in single.groupby("study"):
        x = (g.N * g.l / g.M).to_numpy()
        y = (g.Z**2).to_numpy()
        _, _, w = free_fits(x, y, g.w_ld.to_numpy(), np.ones_like(y, dtype=bool))
        mine = got.loc[study].reindex(g.SNP).to_numpy()
        assert np.allclose(mine, w, rtol=1e-9)


def test_fixed_intercept_matches_numpy(spark, sf001, single):
    got = {r.study: r for r in H.h2_fixed_intercept_query(spark, sf001).collect()}
    for study, g in single.groupby("study"):
        g, b = blocks_of(g.copy())
        x = (g.N * g.l / g.M).to_numpy()
        y = (g.Z**2).to_numpy()
        h, w = fixed_fits(x, y, g.w_ld.to_numpy(), 1.0, (y.mean() - 1) / x.mean())
        blk = g.block.to_numpy()
        dels = [np.sum(w[blk != k] * x[blk != k] * (y[blk != k] - 1)) / np.sum(w[blk != k] * x[blk != k] ** 2) for k in range(b)]
        r = got[study]
        assert math.isclose(r.h2, h, rel_tol=1e-9)
        assert math.isclose(r.h2_se, jk_se(dels), rel_tol=1e-6)
        assert r.intercept == 1.0 and r.intercept_se is None


def test_delete_values_give_the_standard_errors(spark, sf001):
    summary = {r.study: r for r in H.estimate_h2_query(spark, sf001).collect()}
    deletes = H.jackknife_delete_query(spark, sf001).toPandas()
    for study, g in deletes.groupby("study"):
        assert math.isclose(jk_se(g.h2_delete), summary[study].h2_se, rel_tol=1e-9)
        assert math.isclose(jk_se(g.intercept_delete), summary[study].intercept_se, rel_tol=1e-9)
        assert sorted(g.block) == list(range(len(g)))


def test_coefficient_table_and_results_join(spark, sf001):
    coef = {(r.study, r.annot): r for r in H.annot_coefficients_query(spark, sf001).collect()}
    part = {(r.study, r.annot): r for r in H.h2_partitioned_query(spark, sf001).collect()}
    results = {(r.study, r.annot): r for r in H.h2_partitioned_results_query(spark, sf001).collect()}
    enrich = {(r.study, r.annot): r for r in H.overlap_enrichment_query(spark, sf001).collect()}
    assert set(coef) == set(part) == set(results) == set(enrich)
    for k, c in coef.items():
        assert math.isclose(c.coefficient, part[k].tau, rel_tol=1e-12)
        assert math.isclose(c.coefficient_z, part[k].tau / part[k].tau_se, rel_tol=1e-12)
        assert math.isclose(results[k].enrichment, enrich[k].enrichment, rel_tol=1e-12)
        assert math.isclose(results[k].coefficient_se, c.coefficient_se, rel_tol=1e-12)
    assert "tfbs" not in {a for _, a in coef}


def test_liability_factor_matches_standard_library(spark, sf001):
    nd = NormalDist()
    rows = H.h2_liability_query(spark, sf001).collect()
    traits = {r.study_id: r for r in Tables(spark, sf001).study_traits().collect()}
    for r in rows:
        tr = traits.get(r.study)
        k, p = (tr.pop_prev, tr.samp_prev) if tr else (None, None)
        if tr and tr.trait_type == "case_control" and k is not None and p is not None and 0 < k < 1 and 0 < p < 1:
            expected = k**2 * (1 - k) ** 2 / (p * (1 - p) * nd.pdf(nd.inv_cdf(1 - k)) ** 2)
            assert math.isclose(r.factor, expected, rel_tol=1e-9)
            if r.h2 is not None:
                assert math.isclose(r.h2_liab, r.h2 * expected, rel_tol=1e-9)
        else:
            assert r.factor is None and r.h2_liab is None


def test_study_report_agrees_with_its_parts(spark, sf001):
    report = {r.study_id: r for r in H.study_h2_report_query(spark, sf001).collect()}
    qc = {r.study_id: r for r in M.study_qc_report_query(spark, sf001).collect()}
    h2 = {r.study: r for r in H.gwas_to_h2_query(spark, sf001).collect()}
    assert set(report) == set(qc)
    for s, r in report.items():
        assert r.n_read == qc[s].n_read and r.n_kept == qc[s].n_kept
        if s in h2 and h2[s].h2 is not None:
            assert math.isclose(r.h2, h2[s].h2, rel_tol=1e-12)
        else:
            assert r.h2 is None


def test_gwas_to_h2_uses_munged_rows_in_both_panels(spark, sf001):
    t = Tables(spark, sf001)
    munged = M.munge_studies_query(spark, sf001)
    scores = t.ld_scores().select("SNP")
    w = t.ld_weights().select("SNP")
    merged = munged.join(scores, "SNP").join(w, "SNP").toPandas()
    got = {r.study: r for r in H.gwas_to_h2_query(spark, sf001).collect()}
    for study, g in merged.groupby("study_id"):
        assert got[study].n_snps == len(g)
        assert math.isclose(got[study].mean_chisq, float((g.Z**2).mean()), rel_tol=1e-9)
        chisq = np.sort(g.Z.to_numpy() ** 2)
        assert math.isclose(got[study].lambda_gc, float(np.median(chisq)) / 0.4549, rel_tol=1e-9)


def test_weight_floors_and_clips(spark):
    # Made-up inputs: an intercept below the floor, h2 above 1, and an LD weight below 1.
    df = spark.createDataFrame([(2.0, -1.0, 0.0, 0.5), (2.0, -1.0, 10.0, 0.5), (-0.5, 1.2, 3.0, 4.0)], "h double, a double, x double, w_ld double")
    got = [r.w for r in df.select(regression_weight(F.col("h"), F.col("a"), F.col("x"), F.col("w_ld")).alias("w")).collect()]
    expected = [
        weights(2.0, -1.0, np.array([0.0]), np.array([0.5]))[0],
        weights(2.0, -1.0, np.array([10.0]), np.array([0.5]))[0],
        weights(-0.5, 1.2, np.array([3.0]), np.array([4.0]))[0],
    ]
    assert np.allclose(got, expected, rtol=1e-12)
    assert math.isclose(got[0], 1.0 / 0.001**2) and math.isclose(got[2], 1.0 / (4.0 * 1.2**2))
