"""Refreshed estimates against full fits of the rows before and after the cutoff."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gwaspark.operators import munge as mg
from gwaspark.plans import heritability as hr
from gwaspark.plans import refresh
from gwaspark.plans.munging import allowed_lookup
from gwaspark.sources.tables import Tables


def test_refresh_equals_full_fits(spark, sf001, tmp_path):
    t, state = Tables(spark, sf001), str(tmp_path)
    gwas, allowed = t.gwas_assoc(), allowed_lookup(t)
    early = F.col("loaded_at") < F.lit(refresh.DEFAULT_CUTOFF)
    munged, fits = [], []
    for rows in (gwas.where(early), gwas):
        table = mg.munge(rows, allowed)
        munged.append({(r.study_id, r.SNP): (r.Z, r.N, r.A1, r.A2) for r in table.collect()})
        sumstats = table.withColumnRenamed("study_id", "study")
        fits.append({r.study: (r.h2, r.h2_se) for r in hr.estimate_h2(hr.assembled(t, sumstats, hr.SINGLE)).summary.collect()})

    first = refresh.refresh_h2_job(t, gwas.where(early), allowed, state).collect()
    assert {r.status for r in first} == {"new"} and {r.study_id for r in first} == {s for s, _ in munged[0]}
    found = {r.study_id: r for r in refresh.refresh_h2_job(t, gwas.where(~early), allowed, state).collect()}
    assert found.keys() == {s for s, _ in munged[1]}
    for study, r in found.items():
        before, after = ({k: v for k, v in m.items() if k[0] == study} for m in munged)
        n_new, n_changed = len(after.keys() - before.keys()), sum(k in after and after[k] != v for k, v in before.items())
        status = "new" if not before else "changed" if n_new + n_changed else "unchanged"
        assert (r.status, r.n_new, r.n_changed) == (status, n_new, n_changed)
        for got, expected in (((r.h2_before, r.h2_before_se), fits[0].get(study)), ((r.h2, r.h2_se), fits[1].get(study))):
            assert [x is None for x in got] == [x is None for x in expected or (None, None)]
            assert all(a is None or a == pytest.approx(b, rel=1e-9) for a, b in zip(got, expected or got))
        if status == "unchanged":
            assert (r.h2_before, r.h2_before_se) == (r.h2, r.h2_se)
    assert len({r.status for r in found.values()}) > 1

    again = refresh.refresh_h2_job(t, gwas.where(~early), allowed, state).collect()
    assert {(r.study_id, r.status, r.h2, r.h2_se) for r in again} == {(s, "unchanged", r.h2, r.h2_se) for s, r in found.items()}
