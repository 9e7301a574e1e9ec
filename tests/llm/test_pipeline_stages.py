"""The rows that a pipeline stage keeps, on made-up documents."""

import corpus_pipeline

ITEM = "Which of the seven rivers runs north through the old salt town? It is the Amber."


def test_leaks_go_row_by_row(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = "A plain text about other things that shares no long passage with any question."
    rows = [(None, f"x. {ITEM}"), (None, clean), (7, ITEM.upper()), (7, clean), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted([(None, clean), (7, clean), (8, None), (9, "")], key=repr)


def test_copies_go_row_by_row(spark):
    words = [f"word{i}" for i in range(60)]
    first, near, other = " ".join(words), " ".join([*words[:-1], "end"]), " ".join(reversed(words))
    rows = [(3, near), (2, first), (7, first), (7, other), (7, other), (None, near), (None, "alone here"), (9, None), (10, None), (11, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    expected = [(2, first), (7, other), (None, "alone here"), (9, None), (10, None), (11, "")]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(expected, key=repr)
    assert corpus_pipeline.keep_one_of_each_group(spark, docs.limit(0), "").count() == 0
