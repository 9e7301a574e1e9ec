"""Reading listed study files that name no study and differ in their columns, and a run over text files."""

from __future__ import annotations

import gzip
import os

import pytest

from gwaspark.plans import batch_runs as B
from gwaspark.sources.study_files import study_files
from gwaspark.sources.tables import GWAS_SCHEMA


def test_files_and_folders_with_different_columns(spark, tmp_path):
    spark.createDataFrame([("1", 5, 0.5)], "chrom string, pos int, pval double").write.parquet(f"{tmp_path}/A 1.parquet")
    spark.createDataFrame([("2", 7, "T"), ("2", 7, "T")], "chrom string, pos long, alt string").coalesce(1).write.parquet(f"{tmp_path}/made")
    part = next(f for f in os.listdir(f"{tmp_path}/made") if f.startswith("part"))
    os.link(f"{tmp_path}/made/{part}", f"{tmp_path}/B.parquet")
    paths = [f"{tmp_path}/A 1.parquet/", f"{tmp_path}//A 1.parquet", f"{tmp_path}/gone.parquet", f"{tmp_path}/B.parquet"]
    rows, listed = study_files(spark.createDataFrame(list(enumerate(paths)), "line_no long, path string"))
    assert rows.columns == list(GWAS_SCHEMA)
    got = sorted((r.study_id, r.chrom, r.pos, r.alt, r.pval, r.loaded_at) for r in rows.collect())
    assert got == [("A 1", "1", 5, None, 0.5, None), ("B", "2", 7, "T", None, None), ("B", "2", 7, "T", None, None)]
    assert {r.study_id: r.found for r in listed.collect()} == {"A 1": True, "B": True, "gone": False}
    in_folder, _ = study_files(spark.createDataFrame([(0, "lake://old/B.parquet")], "line_no long, path string"), str(tmp_path))
    assert in_folder.count() == 2
    assert study_files(spark.createDataFrame([], "line_no long, path string"))[0].count() == 0


def test_heritability_run_over_plain_and_gzip_files(spark, sf001, tmp_path):
    folder = tmp_path / "sumstats"
    folder.mkdir()
    lines = spark.read.parquet(f"{sf001}/sumstats_files.parquet").orderBy("file_name", "line_no").collect()
    for i, name in enumerate(sorted({r.file_name for r in lines})):
        text = "\n".join(r.line for r in lines if r.file_name == name) + "\n"
        base = os.path.basename(name).removesuffix(".gz")
        write = gzip.open if i % 2 else open
        with write(folder / (base + ".gz" * (i % 2)), "wt", newline="") as file:
            file.write(text)
    args = [f"{sf001}/{t}.parquet" for t in ("ld_scores", "ld_weights", "annot_counts")]
    got = {(r.study, r.intercept_mode): r for r in B.heritability_run_job(spark, str(folder), *args, str(tmp_path / "out")).collect()}
    expected = B.heritability_run_query(spark, sf001).collect()
    assert len(got) == len(expected) > 0
    for r in expected:
        other = got[r.study, r.intercept_mode]
        assert (other.estimator, other.n_snps) == (r.estimator, r.n_snps) and other.h2 == pytest.approx(r.h2)
    assert {"summary", "rejects", "file_log", "stage_counts"} <= set(os.listdir(tmp_path / "out"))


def test_edge_studies_of_a_run(spark):
    """Made-up input: a cap that removes every row, and a study whose scores are all constant."""
    rows = [("high", f"rs{i}", 1, i, 50.0 + i, 1000.0, 1.0, ["a", "b"], [float(i), float(i % 3)], [50.0, 50.0]) for i in range(6)]
    rows += [("bare", f"rs{i}", 1, i, 1.0, 1000.0, 1.0, [], [], []) for i in range(4)]
    ddl = "study string, SNP string, CHR int, BP long, Z double, N double, w_ld double, annots array<string>, ld array<double>, m array<double>"
    got = {(r.study, r.intercept_mode): r for r in B.heritability_run(spark.createDataFrame(rows, ddl)).collect()}
    assert [(got["high", m].estimator, got["high", m].n_snps, got["high", m].h2) for m in ("free", "fixed")] == [("partitioned", 0, None)] * 2
    assert [(got["bare", m].estimator, got["bare", m].n_snps, got["bare", m].intercept) for m in ("free", "fixed")] == [(None, 4, None), (None, 4, 1.0)]
