"""Credible sets and shared causes against plain versions with exact fractions of the factors."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal, getcontext

import numpy as np
import pytest

from gwaspark.operators import fine_mapping as fm
from gwaspark.operators.loci import significant_loci

getcontext().prec = 60  # a decimal holds factors of any size
DDL = (
    "study_id string, chrom string, pos long, ref string, alt string, beta double, se double, pval double, "
    "n_total long, n_cases long, eaf double"
)


@pytest.fixture(scope="module")
def studies(spark):
    """Made-up studies with signals at some shared positions, repeats with other values, and unusable rows."""
    draw, rows = np.random.default_rng(2), []
    for study in "abcd":
        for pos in range(0, 6_000_000, 50_000):
            for alt in "CG"[: draw.integers(1, 3)]:
                strong = pos % 1_500_000 == 0 and draw.random() < 0.8
                z = float(draw.choice([8, 12, 60]) if strong else draw.normal(0, 2))
                se = float(draw.choice([0.02, 0.05]))
                rows.append((study, "1", pos, "a", alt, z * se, se, math.erfc(abs(z) / 2**0.5) or 1e-320, int(draw.choice([10, 20])), None, 0.5))
                if draw.random() < 0.2:
                    again = (*rows[-1][:5], float(draw.choice([math.nan, 0.1, math.inf])), se, 0.5, [None, 5, 30][draw.integers(3)], 1, None)
                    rows.append(again)
        rows.append((study, "1", 10, None, "C", 0.1, 0.1, 0.5, 10, None, None))
    return spark.createDataFrame(rows + rows[:100], DDL), rows


@pytest.fixture(scope="module")
def factors(studies):
    """Factor of every candidate by locus."""
    table, rows = studies
    found = {}
    for lead in significant_loci(table).collect():
        best = {}
        for r in rows:
            if (r[0], r[1]) == (lead.study_id, lead.chrom) and abs(r[2] - lead.pos) <= 500_000 and r[3] and math.isfinite(r[5]):
                key = ("_".join([r[1], str(r[2]), *sorted([r[3].upper(), r[4]])]), r[2])
                last = lambda v: (v is None, v or 0)
                order = (last(r[8] and -r[8]), r[3], r[4], last(r[10]), r[6], last(r[9]), r[5], r[7])
                best[key] = min(best.get(key, (order, r)), (order, r))
        found[lead.study_id, lead.chrom, lead.pos] = locus = {}
        for key, (_, r) in best.items():
            v, w = Decimal(r[6]) ** 2, Decimal(0.15) ** 2
            locus[key] = (v / (v + w)).sqrt() * (Decimal(r[5]) ** 2 / v * w / (2 * (v + w))).exp()
    return found


def test_credible_sets(studies, factors):
    got = defaultdict(list)
    for r in fm.credible_sets(fm.candidates(studies[0])).orderBy("rank").collect():
        got[r.study_id, r.chrom, r.lead_pos].append((r.snpid, r.pos, r.posterior, r["rank"]))
    assert got.keys() == factors.keys() and len(got) > 8
    for locus, values in factors.items():
        total, reached, expected = sum(values.values()), 0, []
        for (snpid, pos), factor in sorted(values.items(), key=lambda x: (-x[1], x[0][1], x[0][0])):
            if reached < 0.95:
                expected.append((snpid, pos, float(factor / total), len(expected) + 1))
                reached += factor / total
        assert [(a, b, d) for a, b, _, d in got[locus]] == [(a, b, d) for a, b, _, d in expected]
        assert [x[2] for x in got[locus]] == pytest.approx([x[2] for x in expected], rel=1e-9)


def test_shared_causal_loci(studies, factors):
    expected = {}
    for one, f1 in factors.items():
        for two, f2 in factors.items():
            shared = sorted(f1.keys() & f2.keys())
            if one[0] < two[0] and one[1] == two[1] and abs(one[2] - two[2]) <= 500_000 and shared:
                s1, s2 = (sum(f[k] for k in shared) for f in (f1, f2))
                s12 = sum(f1[k] * f2[k] for k in shared)
                prior, both = Decimal("1e-4"), Decimal("1e-5")
                total = 1 + prior * s1 + prior * s2 + prior**2 * (s1 * s2 - s12) + both * s12
                top = max(shared, key=lambda k: f1[k] * f2[k])[0]
                expected[one[0], two[0], one[1], one[2], two[2]] = (len(shared), float(both * s12 / total), top)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in fm.shared_causal_loci(fm.candidates(studies[0])).collect()}
    assert got.keys() == expected.keys() and len(got) > 8
    for pair, (n, p, top) in expected.items():
        assert (got[pair][0], got[pair][2]) == (n, top) and got[pair][1] == pytest.approx(p, rel=1e-8)
    assert min(p for _, p, _ in expected.values()) < 0.5 < max(p for _, p, _ in expected.values())
