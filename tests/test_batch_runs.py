"""Writers after stops and changed options, undefined fits, and whole heritability runs."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gwaspark.plans import batch_runs as B
from gwaspark.plans import heritability as H
from gwaspark.sources import sinks
from gwaspark.sources.tables import Tables


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="gwaspark-out-", dir="/tmp")


def test_values_keep_their_outer_spaces(spark, out_dir):
    sinks.write_tsv(spark.createDataFrame([(" rs1 ", 1)], "SNP string, N int"), f"{out_dir}/one")
    sinks.write_per_study(spark.createDataFrame([("s", " rs1 ")], "study_id string, SNP string"), f"{out_dir}/all", compression=None)
    for path in ("one", "all/study_id=s"):
        name = next(f for f in os.listdir(f"{out_dir}/{path}") if f.endswith(".csv"))
        with open(f"{out_dir}/{path}/{name}") as file:
            assert file.read().splitlines()[1].split("\t")[0] == " rs1 "


def test_a_table_is_written_anew_after_a_stop_and_with_new_rows(spark, out_dir):
    os.makedirs(f"{out_dir}/qc/v=000000000000-stopped/_temporary")
    first = sinks.write_table(spark.range(2), f"{out_dir}/qc")
    second = sinks.write_table(spark.range(5), f"{out_dir}/qc")
    assert (spark.read.parquet(first).count(), spark.read.parquet(second).count()) == (2, 5)
    assert sinks.read_latest_snapshot(spark, f"{out_dir}/qc").count() == 5


def regression_rows(spark, scores: dict[str, list[tuple[float, ...]]]):
    """Made-up regression rows of several studies; one tuple of scores per SNP."""
    rows = [
        (s, f"rs{i}", 1, i, 1.0 + 0.3 * i, 1000.0, 1.0, [f"a{c}" for c in range(len(ld))], [float(x) for x in ld], [50.0] * len(ld))
        for s, lds in scores.items()
        for i, ld in enumerate(lds)
    ]
    return spark.createDataFrame(
        rows, "study string, SNP string, CHR int, BP long, Z double, N double, w_ld double, annots array<string>, ld array<double>, m array<double>"
    )


def test_undefined_single_fits_are_null(spark):
    rows = regression_rows(spark, {"one": [(1,)], "two": [(1,), (2,)], "same": [(3,)] * 5, "three": [(1,), (2,), (4,)]})
    got = {r.study: r for r in H.estimate_h2(rows, estimator="free").summary.collect()}
    assert {s: (r.h2 is None, r.h2_se is None) for s, r in got.items()} == {
        "one": (True, True), "two": (False, True), "same": (True, True), "three": (False, False),
    }


def test_undefined_partitioned_fits_are_null(spark):
    varied = [(1, 5), (2, 3), (4, 4), (3, 9), (7, 2), (5, 5), (6, 1)]
    rows = regression_rows(spark, {"few": varied[:2], "collinear": [(a, 2 * a) for a, _ in varied], "least": varied[:3], "fine": varied})
    for intercept in (None, 1.0):
        got = {r.study: r for r in H.fit_partitioned(rows, intercept=intercept).estimates().where("annot = 'a0'").collect()}
        assert got["collinear"].tau is None and got["collinear"].tau_se is None
        assert got["fine"].tau is not None and got["fine"].tau_se is not None
        assert (got["few"].tau is None) == (intercept is None) and got["few"].tau_se is None
        assert got["least"].tau is not None and (got["least"].tau_se is None) == (intercept is None)


def test_manifest_run_fits_from_the_written_files(spark, sf001, out_dir):
    t = Tables(spark, sf001)
    got = {r.study_id: r for r in B.manifest_to_h2(t, out_dir).collect()}
    expected = {r.study: r for r in H.gwas_to_h2_query(spark, sf001).collect()}
    assert any(r.status == "missing" for r in got.values()) and any(r.status == "ok" for r in got.values())
    for study, row in got.items():
        if row.status == "ok":
            assert row.n_snps == expected[study].n_snps and row.h2 == pytest.approx(expected[study].h2, rel=1e-9)


def test_heritability_run_chooses_the_estimator(spark, sf001):
    t = Tables(spark, sf001)
    rows = H.assembled(t, H.text_sumstats(t))
    single = H.assembled(t, H.text_sumstats(t), ["coding"]).withColumn("study", F.concat("study", F.lit("-one")))
    bare = rows.limit(3).select("*").withColumns({"study": F.lit("none"), "annots": F.array().cast("array<string>")})
    empty = F.array().cast("array<double>")
    rows = rows.unionByName(single).unionByName(bare.withColumns({"ld": empty, "m": empty}))
    got = {(r.study, r.intercept_mode): r for r in B.heritability_run(rows).collect()}
    partitioned = {r.study: r for r in H.h2_summary_query(spark, sf001).collect()}
    for study, row in partitioned.items():
        assert got[study, "free"].h2 == pytest.approx(row.h2) and got[study, "free"].estimator == "partitioned"
        assert got[study, "fixed"].intercept == 1.0 and got[study, "fixed"].intercept_se is None
        assert (got[f"{study}-one", "free"].estimator, got[f"{study}-one", "fixed"].estimator) == ("two_step", "one_step")
    assert (got["none", "free"].estimator, got["none", "free"].h2, got["none", "free"].collinear) == (None, None, None)
