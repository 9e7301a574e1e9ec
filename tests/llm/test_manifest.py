import hashlib

import pytest
from pyspark.sql import functions as F

from gwaspark.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root over some digests, and each one's siblings level by level, by plain recursion."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 16] for i in range(0, len(nodes), 16)]
    root, above = tree([sha(*run) for run in runs])
    return root, [run[:i] + run[i + 1 :] + above[r] for r, run in enumerate(runs) for i in range(len(run))]


def test_rows_with_nulls_and_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "é")], "a long, b string, c string, d string")
    assert row.select(manifest.row_digest(*map(F.col, "abcd"))).first()[0] == sha("1:7", "-", "0:", "2:é")


@pytest.mark.parametrize("levels", [2, 3])
def test_equals_plain_trees(spark, levels):
    """Sources of many sizes, around whole runs and blocks; with small blocks several rounds are needed."""
    sizes = {None: 3, "": 1, "Z": 16, "a": 17, "b": 256, "c": 257, "é": 300, "d": 4097, **{f"s{i:02}": 1 + i % 2 for i in range(20)}}
    rows = [(i, source, sha(f"{source}{i}"), 1) for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, source string, digest string, root int").repartition(5)
    texts = {"text": manifest.proof_text(F.col("proof")), "folded": manifest.fold(F.col("digest"), F.col("proof"))}
    found = {(r.source, r.doc_id): r for r in manifest.prove(table, levels).withColumns(texts).collect()}
    order = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([sha(f"{s}{i}") for i in range(sizes[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    assert len(found) == len(rows)
    for (source, doc_id), row in found.items():
        assert row.roots == [trees[source][0], root] and row.folded == root
        assert row.text == "".join(trees[source][1][doc_id] + above[order.index(source)])


def test_changes_show_and_repeats_stay(spark):
    rows = [(1, "a", sha("1"))] * 3 + [(None, "a", sha("2"))]
    proven = manifest.prove(spark.createDataFrame(rows, "doc_id long, source string, digest string"))
    folded = proven.select(manifest.fold(F.col("digest"), F.col("proof")), manifest.fold(F.lit(sha("3")), F.col("proof")), F.get("roots", 1))
    assert len(proven.collect()) == 4 and all(r[0] == r[2] != r[1] for r in folded.collect())


def test_empty_table(spark):
    assert manifest.prove(spark.createDataFrame([], "doc_id long, source string, digest string")).count() == 0
