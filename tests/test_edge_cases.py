"""Hand-built rows, odd ones included, for the keys, quantiles, blocks, caps, parser and manifest."""

from __future__ import annotations

import gzip
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from gwaspark.functions.keys import allele_pair_key, study_from_file_name, study_id_from_path, variant_key
from gwaspark.functions.normal import p_to_z, signed_z
from gwaspark.operators import manifest as mf
from gwaspark.operators import regression_input as ri
from gwaspark.operators.qc import grouped_median
from gwaspark.plans.heritability import estimate_h2
from gwaspark.sources.sumstats_text import parse_sumstats, read_sumstats_text


def test_allele_pair_key(spark):
    rows = [("g", "A"), ("A", "G"), ("AT", "A"), ("A", "A"), ("A", None), (None, None), ("c", "t")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r[0] for r in df.select(allele_pair_key("a", "b")).collect()]
    assert got == ["A_G", "A_G", "A_AT", "A_A", None, None, "C_T"]
    swapped = [r[0] for r in df.select(allele_pair_key("b", "a")).collect()]
    assert swapped == got


def test_variant_key(spark):
    df = spark.createDataFrame([("X", 100, "T", "C"), (None, 100, "T", "C"), ("chr1", 5, "a", "g"), ("1", None, "A", "G")], "c string, p bigint, r string, a string")
    got = [r[0] for r in df.select(variant_key("c", "p", "r", "a")).collect()]
    assert got == ["X_100_C_T", None, "chr1_5_A_G", None]


def test_study_ids_from_paths(spark):
    paths = ["dir/s1.parquet/", "dir/s1.parquet", "lake://a//b/GWS1.parquet//", "s2", "x.parquet.parquet", "Mixed/Case.parquet"]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    assert [r[0] for r in df.select(study_id_from_path("path")).collect()] == ["s1", "s1", "GWS1", "s2", "x.parquet", "Case"]
    files = ["ext/b/EXT1.sumstats.gz", "EXT2.sumstats", "a/EXT3.gz", "a/EXT4"]
    df = spark.createDataFrame([(f,) for f in files], "f string")
    assert [r[0] for r in df.select(study_from_file_name("f")).collect()] == ["EXT1", "EXT2", "EXT3", "EXT4"]


def test_p_to_z_extremes_and_invalid(spark):
    ps = [1.0, 0.05, 5e-8, 1e-300, 5e-324, 0.0, -0.1, 1.1, float("nan"), None]
    df = spark.createDataFrame([(p, -2.0) for p in ps], "p double, b double")
    got = df.select(p_to_z("p").alias("z"), signed_z("p", "b").alias("s")).collect()
    expected = [0.0, 1.959964, 5.451310, 37.065788, 38.485408]
    for r, e in zip(got[:5], expected):
        assert math.isclose(r.z, e, abs_tol=5e-7)
        assert math.isclose(r.s, -e, abs_tol=5e-7)
    assert all(r.z is None and r.s is None for r in got[5:])
    zs = [r.z for r in got[:5]]
    assert zs == sorted(zs)


def test_signed_z_edge_betas(spark):
    df = spark.createDataFrame([(0.05, 0.0), (0.05, float("nan")), (0.05, None), (0.05, 3.0)], "p double, b double")
    got = [r[0] for r in df.select(signed_z("p", "b")).collect()]
    assert got[0] == 0.0 and got[1] is None and got[2] is None and math.isclose(got[3], 1.959964, abs_tol=5e-7)


def _rows(spark, n, study="s"):
    return spark.createDataFrame([(study, f"rs{i}", 1 + i // 4, 100 + i, 1.0, 1000.0) for i in range(n)], "study string, SNP string, CHR int, BP bigint, Z double, N double")


def test_blocks(spark):
    got = [r.block for r in ri.jackknife_blocks(_rows(spark, 10), 4).orderBy("CHR", "BP").collect()]
    assert got == [0, 0, 0, 1, 1, 2, 2, 2, 3, 3]
    got = [r.block for r in ri.jackknife_blocks(_rows(spark, 3), 200).orderBy("CHR", "BP").collect()]
    assert got == [0, 1, 2]
    repart = ri.jackknife_blocks(_rows(spark, 10).repartition(7), 4).orderBy("CHR", "BP").collect()
    assert [r.block for r in repart] == [0, 0, 0, 1, 1, 2, 2, 2, 3, 3]


def test_cap_default_and_strict_removal(spark):
    df = spark.createDataFrame(
        [("a", "rs1", math.sqrt(80.0), 50_000.0), ("a", "rs2", 1.0, 10.0), ("b", "rs3", math.sqrt(150.0), 200_000.0), ("b", "rs4", 14.0, 1.0)],
        "study string, SNP string, Z double, N double",
    )
    caps = {r.study: r.chisq_max for r in ri.chisq_caps(df).collect()}
    assert caps == {"a": 80.0, "b": 200.0}
    report = {r.study: (r.n_before, r.n_removed, r.n_after) for r in ri.cap_report(df).collect()}
    assert report["b"] == (2, 0, 2)
    assert report["a"][1] == sum(1 for z in [math.sqrt(80.0)] if z * z >= 80.0)


def test_parser_binds_by_name_and_rejects_bad_files(spark):
    # Made-up files: different column orders, a carriage return, a missing value, a bad value, no Z column.
    lines = [
        ("a/one.sumstats", 0, "SNP\tA1\tA2\tN\tZ\r"),
        ("a/one.sumstats", 1, "rs1\tA\tG\t1000\t2.0\r"),
        ("a/one.sumstats", 2, "rs1\tA\tG\t1000\t3.0\r"),
        ("a/one.sumstats", 3, "rs2\tA\tG\t12345.0\tNA\r"),
        ("a/two.sumstats.gz", 0, "SNP\tZ\tN"),
        ("a/two.sumstats.gz", 1, "rs9\t-1.5e-3\t500"),
        ("a/bad.sumstats", 0, "SNP\tZ\tN"),
        ("a/bad.sumstats", 1, "rs5\tabc\t500"),
        ("a/short.sumstats", 0, "SNP\tZ\tN"),
        ("a/short.sumstats", 1, "rs6\t1.0"),
        ("a/noz.sumstats", 0, "SNP\tN\tP"),
        ("a/noz.sumstats", 1, "rs7\t10\t0.5"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    sumstats, rejects, log = parse_sumstats(df)
    got = sorted(tuple(r) for r in sumstats.collect())
    assert got == [("one", "rs1", 2.0, 1000.0), ("two", "rs9", -1.5e-3, 500.0)]
    reasons = {r.file_name: (r.reason, r.n_lines) for r in rejects.collect()}
    assert reasons == {
        "a/bad.sumstats": ("bad_value", 2),
        "a/short.sumstats": ("bad_field_count", 2),
        "a/noz.sumstats": ("missing_column", 2),
    }
    logs = {r.file_name: (r.n_read, r.n_incomplete, r.n_repeated) for r in log.collect()}
    assert logs["a/one.sumstats"] == (3, 1, 1)


def test_manifest_slice_and_status(spark):
    manifest = spark.createDataFrame([(i * 2, f"d/S{i % 100}.parquet/") for i in range(120)], "line_no bigint, path string")
    sl = mf.manifest_slice(manifest, 1, 99).orderBy("rank").collect()
    assert [r["rank"] for r in sl] == list(range(1, 100))
    gwas = spark.createDataFrame([("S1", 1), ("S1", 2)], "study_id string, x int")
    status = {r.line_no: (r.study_id, r.n_rows, r.status) for r in mf.manifest_status(manifest, gwas).collect()}
    assert status[2] == ("S1", 2, "ok")
    assert status[0] == ("S0", 0, "missing")
    assert status[202] == ("S1", 2, "repeat")


def test_two_step_with_fixed_intercept_is_an_error(spark):
    with pytest.raises(ValueError):
        estimate_h2(_rows(spark, 5), no_intercept=True, two_step=30.0)


def test_constant_score_is_dropped_with_its_m(spark):
    rows = spark.createDataFrame(
        [("s", f"rs{i}", 1, i, 1.0, 100.0, 1.0 + i, 0.1) for i in range(5)],
        "study string, SNP string, CHR int, BP bigint, Z double, N double, base double, coding double",
    )
    counts = spark.createDataFrame([("base", 1, 10.0), ("base", 2, 5.0), ("coding", 1, 3.0)], "annot string, chrom int, m double")
    got = {r.annot: (r.dropped, r.m) for r in ri.constant_annotations(rows, counts, ["base", "coding"]).collect()}
    assert got == {"base": (False, 15.0), "coding": (True, 3.0)}
    kept = ri.kept_annotations(ri.constant_annotations(rows, counts, ["base", "coding"])).collect()[0]
    assert kept.annots == ["base"] and kept.m == [15.0]


def test_grouped_median_is_exact_with_a_coarse_sketch(spark):
    # Made-up groups: large and small, even and odd counts, heavy ties, a single row.
    rng = np.random.default_rng(7)
    groups = {
        "big_even": rng.chisquare(1, 6000),
        "big_odd": rng.chisquare(1, 5001),
        "ties": np.repeat([0.5, 1.5, 2.5], [1000, 1001, 999]),
        "two": np.array([3.0, 1.0]),
        "one": np.array([4.2]),
    }
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("one", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for accuracy in (50, 10_000):
        got = {r.g: r.median for r in grouped_median(df, "g", "v", accuracy).collect()}
        assert set(got) == set(groups)
        for g, vals in groups.items():
            assert math.isclose(got[g], float(np.median(vals)), rel_tol=1e-12), (accuracy, g)


def test_text_files_plain_and_gzip_parse_in_line_order(spark, tmp_path):
    # Made-up sumstats files: one plain with a repeated SNP, one gzipped with another column order.
    (tmp_path / "s1.sumstats").write_text("SNP\tZ\tN\nrs1\t1.5\t100\nrs2\tNA\t100\nrs1\t9.0\t100\n")
    with gzip.open(tmp_path / "s2.sumstats.gz", "wt") as fh:
        fh.write("SNP\tN\tZ\r\nrs3\t50\t-2.0\r\n")
    lines = read_sumstats_text(spark, str(tmp_path))
    assert lines.where("line_no = 0").count() == 2
    sumstats, rejects, _ = parse_sumstats(lines)
    assert sorted(tuple(r) for r in sumstats.collect()) == [("s1", "rs1", 1.5, 100.0), ("s2", "rs3", -2.0, 50.0)]
    assert rejects.count() == 0
