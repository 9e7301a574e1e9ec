"""Job entry points: what they write, read back, and how a rerun behaves."""

from __future__ import annotations

import gzip
import math
import os
import tempfile

import pytest

from gwaspark.operators import lookup as lk
from gwaspark.operators import munge as mg
from gwaspark.plans import heritability as H
from gwaspark.plans import munging as M
from gwaspark.plans import upsert as U
from gwaspark.sources.tables import Tables


def table(root, name):
    return os.path.join(root, f"{name}.parquet")


def _plain(v):
    return "NaN" if isinstance(v, float) and v != v else v


def rows(df):
    """Sorted rows with NaN made comparable (NaN != NaN in Python)."""
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="gwaspark-out-", dir="/tmp")


def test_munge_studies_job_outputs(spark, sf001, out_dir):
    out = os.path.join(out_dir, "munge")
    res = M.munge_studies_job(spark, table(sf001, "gwas_assoc"), table(sf001, "variant_lookup"), table(sf001, "hm3_snps"), out)
    back = spark.read.options(header=True, sep="\t").schema("SNP STRING, Z DOUBLE, N DOUBLE, A1 STRING, A2 STRING, study_id STRING").csv(f"{out}/sumstats")
    expected = M.munge_studies_query(spark, sf001)
    assert back.count() == expected.count()
    assert spark.read.parquet(res["qc"]).count() == M.sumstats_qc_query(spark, sf001).count()
    assert spark.read.parquet(res["stage_counts"]).count() == spark.read.parquet(table(sf001, "gwas_assoc")).select("study_id").distinct().count()
    assert M.munge_studies_job(spark, table(sf001, "gwas_assoc"), table(sf001, "variant_lookup"), table(sf001, "hm3_snps"), out)["written"] == []


def test_munge_is_idempotent_and_batch_independent(spark, sf001):
    t = Tables(spark, sf001)
    allowed = lk.sized_for_broadcast(lk.allowlisted_lookup(t.variant_lookup(), t.hm3_snps()))
    deduped = mg.deduped_rows(t.gwas_assoc(), allowed)
    again = mg.dedupe_by_rsid(deduped)
    assert rows(deduped) == rows(again)
    one = t.gwas_assoc().where("study_id = 'GWS0001009'")
    alone = rows(mg.munge(one, allowed))
    together = rows(mg.munge(t.gwas_assoc(), allowed).where("study_id = 'GWS0001009'"))
    assert alone == together


def test_upsert_equals_full_munge_and_rerun_changes_nothing(spark, sf001, out_dir):
    t = Tables(spark, sf001)
    allowed = lk.sized_for_broadcast(lk.allowlisted_lookup(t.variant_lookup(), t.hm3_snps()))
    table_dir = os.path.join(out_dir, "munged")
    final = rows(U.upsert_job(spark, t.gwas_assoc(), allowed, table_dir))
    assert final == rows(M.munge_studies_query(spark, sf001))
    late = t.gwas_assoc().where("loaded_at >= '2025-07-01'")
    U.merge_munged(U.preferred_rows(late, allowed), table_dir)
    assert rows(U.munged_view(spark, table_dir)) == final


def test_estimate_h2_job_writes_summary_and_logs(spark, sf001, out_dir):
    out = os.path.join(out_dir, "h2")
    summary = H.estimate_h2_job(
        spark, table(sf001, "sumstats_files"), table(sf001, "ld_scores"), table(sf001, "ld_weights"),
        table(sf001, "annot_counts"), out, pop_prev=0.01, samp_prev=0.5,
    )
    got = {r.study: r for r in summary.collect()}
    ref = {r.study: r for r in H.estimate_h2_query(spark, sf001).collect()}
    assert set(got) == set(ref)
    for s, r in got.items():
        assert abs(r.h2 - ref[s].h2) < 1e-9
        assert abs(r.h2_liab - r.h2 * 0.5519072980631701) < 1e-9
    for part in ["stage_counts", "rejects", "file_log"]:
        assert os.path.isdir(os.path.join(out, part))


def test_estimate_h2_rejects_half_prevalences(spark, sf001, out_dir):
    with pytest.raises(ValueError):
        H.estimate_h2_job(
            spark, table(sf001, "sumstats_files"), table(sf001, "ld_scores"), table(sf001, "ld_weights"),
            table(sf001, "annot_counts"), os.path.join(out_dir, "x"), pop_prev=0.01,
        )


def test_partitioned_job_writes_results_and_jackknife_files(spark, sf001, out_dir):
    out = os.path.join(out_dir, "part")
    back = H.partitioned_h2_job(
        spark, table(sf001, "sumstats_files"), table(sf001, "ld_scores"), table(sf001, "ld_weights"),
        table(sf001, "annot_counts"), table(sf001, "snp_annot"), out, print_cov=True, print_delete_vals=True,
    )
    assert back.count() == H.h2_partitioned_results_query(spark, sf001).count()
    for part in ["results", "summary", "dropped_annotations", "cov", "delete", "part_delete"]:
        assert os.path.isdir(os.path.join(out, part)), part
    dropped = spark.read.parquet(os.path.join(out, "dropped_annotations"))
    assert {r.annot for r in dropped.collect()} == {"tfbs"}


def test_validation_job_splits_rows(spark, sf001, out_dir):
    res = M.gwas_validation_job(spark, table(sf001, "gwas_assoc"), os.path.join(out_dir, "v"))
    n = spark.read.parquet(table(sf001, "gwas_assoc")).count()
    valid = spark.read.parquet(res["valid"]).count()
    bad = spark.read.parquet(res["quarantine"]).count()
    assert valid + bad == n and bad == M.gwas_row_validation_query(spark, sf001).count()


def test_gwas_end_to_end_jobs(spark, sf001, out_dir):
    args = [table(sf001, n) for n in ["gwas_assoc", "variant_lookup", "hm3_snps", "ld_scores", "ld_weights", "annot_counts"]]
    summary = {r.study: r for r in H.gwas_to_h2_job(spark, *args, os.path.join(out_dir, "e2e")).collect()}
    expected = {r.study: r for r in H.gwas_to_h2_query(spark, sf001).collect()}
    assert set(summary) == set(expected)
    for s, r in summary.items():
        for k in ["n_snps", "h2", "h2_se", "intercept", "intercept_se", "mean_chisq", "lambda_gc"]:
            a, b = getattr(r, k), getattr(expected[s], k)
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9), (s, k, a, b)
    assert os.path.isdir(os.path.join(out_dir, "e2e", "sumstats")) and os.path.isdir(os.path.join(out_dir, "e2e", "qc"))
    res = H.gwas_to_enrichment_job(spark, *args, table(sf001, "snp_annot"), os.path.join(out_dir, "enrich"))
    assert res.count() == H.gwas_to_enrichment_query(spark, sf001).count()


def test_study_status_marks_fittable(spark, sf001):
    t = Tables(spark, sf001)
    status = H.study_status(H.assembled(t, H.text_sumstats(t))).collect()
    assert status and all(r.fittable and r.n_annots == 5 for r in status)
