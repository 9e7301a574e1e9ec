"""Meta-analysis, causal effects and consistency against plain versions that loop over the harmonised rows."""

from __future__ import annotations

import math
from collections import defaultdict
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwaspark.functions.normal import chisq_upper_tail, p_to_z, two_sided_p
from gwaspark.operators import combine as cb

DDL = "study_id string, chrom string, pos long, ref string, alt string, beta double, se double, pval double, n_total long, eaf double"


def normal_p(z):
    return math.erfc(abs(z) / math.sqrt(2))


def chisq_tail(q, df):
    """By the recurrence Q(df + 2) = Q(df) + density term."""
    tail, k = (normal_p(math.sqrt(q)), 1) if df % 2 else (math.exp(-q / 2), 2)
    while k < df:
        tail += math.exp(k / 2 * math.log(q / 2) - q / 2 - math.lgamma(k / 2 + 1))
        k += 2
    return tail


@pytest.fixture(scope="module")
def made_up(spark):
    """Six made-up studies with gaps, missing frequencies, zero effects and strong associations."""
    draw, rows = np.random.default_rng(11), []
    for i in range(150):
        for study in "abcdef":
            if draw.random() < 0.7:
                beta, se = float(draw.choice([0.0, draw.normal(0, 0.2)])), float(draw.uniform(0.01, 0.05))
                eaf = [None, math.nan, 0.0, float(draw.uniform(0, 1)), 0.5][draw.integers(5)]
                pval = [1e-12, 1e-9, normal_p(beta / se), math.nan, None][draw.integers(5)]
                rows.append((study, "1", i * 200_000, "A", "C", beta, se, pval, [None, 0, 5000][draw.integers(3)], eaf))
    return spark.createDataFrame(rows, DDL), rows


def test_tail_probabilities(spark):
    zs = [0.0, 1e-9, 0.5, 1.959964, 2.999, 3.0, 5.5, 10.0, -10.0, 37.0]
    got = spark.createDataFrame([(z,) for z in zs], "z double").select(two_sided_p("z")).collect()
    assert [r[0] for r in got] == pytest.approx([normal_p(z) for z in zs], rel=1e-11)
    cases = [(q, df) for q in (1e-6, 0.7, 3.0, 40.0, 900.0, 1900.0) for df in (1, 2, 3, 4, 9, 30, 2001)]
    table = spark.createDataFrame(cases + [(0.0, 3), (None, 3)], "q double, df long").select(chisq_upper_tail("q", "df"))
    *tails, of_zero, of_null = [r[0] for r in table.collect()]
    assert tails == pytest.approx([chisq_tail(*c) for c in cases], rel=1e-9) and (of_zero, of_null) == (1.0, None)


def check_meta(found, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[1:5])].append(r)
    assert len(found) == len(groups)
    for r in found:
        group = groups[r.chrom, r.pos, r.ref, r.alt]
        w = [1 / g[6] ** 2 for g in group]
        beta, se = sum(a * g[5] for a, g in zip(w, group)) / sum(w), sum(w) ** -0.5
        q = sum(a * (g[5] - beta) ** 2 for a, g in zip(w, group))
        sizes = [g[8] for g in group if g[8] is not None]
        assert (r.n_studies, r.n_total) == (len(group), sum(sizes) if sizes else None)
        assert (r.beta, r.se, r.pval) == pytest.approx((beta, se, normal_p(beta / se)), rel=1e-9, abs=1e-300)
        if len(group) == 1:
            assert r.q is None and r.q_pval is None
        else:
            assert r.q == pytest.approx(q, rel=1e-7, abs=1e-20) and r.q_pval == pytest.approx(chisq_tail(q, len(group) - 1) if q else 1, rel=1e-6)


def test_meta_analysis(made_up):
    table, rows = made_up
    check_meta(cb.meta_analysis(table).collect(), rows)
    check_meta(cb.meta_analysis(table, ["a", "c"]).collect(), [r for r in rows if r[0] in "ac"])


def test_causal_effects(made_up):
    table, rows = made_up
    effects, expected = {(r[0], r[2]): r for r in rows}, {}
    for exposure in "abcdef":
        left, leads = [r for r in rows if r[0] == exposure and r[7] and 0 < r[7] <= 5e-8], []
        while left:
            leads.append(min(left, key=lambda r: (r[7], r[2])))
            left = [r for r in left if abs(r[2] - leads[-1][2]) > 500_000]
        for outcome in set("abcdef") - {exposure}:
            pairs = [(x[5], *effects[outcome, x[2]][5:7]) for x in leads if (outcome, x[2]) in effects]
            if pairs:
                x, y, s = map(np.array, zip(*pairs))
                d, n = (x**2 / s**2).sum(), len(x)
                effect = (x * y / s**2).sum() / d if d else None
                q = ((y - effect * x) ** 2 / s**2).sum() if d and n > 1 else None
                se = math.sqrt(max(1, q / (n - 1) if n > 1 else 1) / d) if d else None
                expected[exposure, outcome] = (n, effect, se, normal_p(effect / se) if d else None, q)
    found = {(r.exposure, r.outcome): tuple(r)[2:] for r in cb.causal_effects(table).collect()}
    assert found.keys() == expected.keys() and len(found) == 30
    for pair, values in expected.items():
        assert found[pair] == pytest.approx(values, rel=1e-8)


def test_one_instrument_and_no_effect(spark):
    rows = [("x", "1", 1, "A", "C", 0.5, 0.1, 1e-9, 10, None), ("y", "1", 1, "A", "C", 0.25, 0.1, 0.5, 10, None),
            ("zero", "2", 1, "A", "C", 0.0, 0.1, 1e-9, 10, None), ("y", "2", 1, "A", "C", 0.25, 0.1, 0.5, 10, None)]
    found = {(r.exposure, r.outcome): tuple(r)[2:] for r in cb.causal_effects(spark.createDataFrame(rows, DDL)).collect()}
    assert found["x", "y"] == pytest.approx((1, 0.5, 0.2, normal_p(2.5), None))
    assert found["zero", "y"] == (1, None, None, None, None) and len(found) == 2


def test_study_consistency(spark, made_up):
    table, rows = made_up
    finite = lambda v: v is not None and math.isfinite(v)
    by_pos = defaultdict(list)
    for r in rows:
        if finite(r[9]):
            by_pos[r[2]].append(r[9])
    z_of = dict(table.select("pval", p_to_z("pval")).where(F.col("pval") <= 1).distinct().collect())
    for r in cb.study_consistency(table).collect():
        own = [x for x in rows if x[0] == r.study_id]
        pairs = [(x[9], median(by_pos[x[2]])) for x in own if finite(x[9]) and len(by_pos[x[2]]) >= 3]
        sds = [x[6] * math.sqrt(2 * x[9] * (1 - x[9]) * x[8]) for x in own if finite(x[9]) and 0 < x[9] < 1 and x[8]]
        p_off = sum(finite(x[7]) and abs(z_of[x[7]] - abs(x[5] / x[6])) > 0.1 for x in own)
        assert (r.n_variants, r.n_compared, r.n_p_off) == (len(own), len(pairs), p_off)
        assert r.n_eaf_off == sum(abs(a - b) > 0.2 for a, b in pairs)
        assert (r.eaf_corr, r.trait_sd) == pytest.approx((np.corrcoef(*zip(*pairs))[0, 1], median(sds)))


def test_constant_frequencies_have_no_correlation(spark):
    rows = [(s, "1", i, "A", "C", 0.1, 0.1, 0.3, None, 0.3) for s in "abc" for i in range(5)]
    found = cb.study_consistency(spark.createDataFrame(rows, DDL)).collect()
    assert [(r.n_compared, r.eaf_corr, r.trait_sd) for r in found] == [(5, None, None)] * 3
