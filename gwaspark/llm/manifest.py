"""A Merkle manifest of a dataset: one digest that fixes every row, and a proof for each row.

Rows are leaves. Within each source they are sorted, and every ``FAN`` consecutive nodes are
hashed into one of the next level until one is left; the sources' roots are joined into one
root in the same way.

Builders work on aligned blocks of ``FAN ** LEVELS`` nodes, so each level of a block is complete in
itself. A builder appends nodes to its log in the order in which they are completed: each
leaf, then the nodes that it closes. With this postorder a node's place follows from the
sizes of the subtrees before it, so proofs read siblings from the log without an index. The
blocks' roots are the leaves of the next round; three rounds cover 68 billion rows a source.

A proof is a list of steps from the leaf up: the digests before and after the node in its
run. ``fold`` hashes a leaf through its proof, which gives the root if nothing was changed.

Edge cases: a null field counts as ``-``, so it differs from an empty one. Null sources
form a source of their own, sorted first. Repeated rows are leaves of their own. An empty
table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gwaspark.llm.numbering import numbered
from gwaspark.session import broadcast_if_small, materialize

FAN = 16
LEVELS = 3
DIGEST = 64
MOST_SOURCES = 1_000_000
SLICE = 256
STEPS = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field as byte count, colon and value, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked).cast("binary"), 256)


def height(n: int, most: int) -> int:
    """Levels that a block adds to a tree of ``n`` nodes, up to ``most``."""
    return next((levels for levels in range(most) if FAN**levels >= n), most)


def append_log(digests: list[str], levels: int) -> str:
    """The digests of a block's nodes in the order of their completion."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def complete(digest: str, level: int) -> None:
        log.append(digest)
        waiting[level].append(digest)

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        complete(sha256("".join(run).encode()).hexdigest(), level + 1)

    for digest in digests:
        complete(digest, 0)
        for level in range(levels):
            if len(waiting[level]) == FAN:
                close(level)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return "".join(log)


def place(level: int, index: int, n: int, levels: int) -> int:
    """The place in the log of a level's node: right after the last of its ``n`` leaves and the levels between."""
    last = min((index + 1) * FAN**level, n) - 1
    return level + sum(last // FAN**k for k in range(levels + 1))


def steps(log: str, n: int, levels: int) -> list[list[dict[str, str]]]:
    """For each leaf of a block, the siblings before and after its node on each level."""
    met: dict[tuple[int, int], dict[str, str]] = {}

    def siblings(level: int, index: int) -> dict[str, str]:
        if (level, index) not in met:
            first = index - index % FAN
            end = min(first + FAN, -(-n // FAN**level))
            run = [log[p * DIGEST : (p + 1) * DIGEST] for p in (place(level, i, n, levels) for i in range(first, end))]
            met.update({(level, first + i): {"before": "".join(run[:i]), "after": "".join(run[i + 1 :])} for i in range(len(run))})
        return met[level, index]

    return [[siblings(level, leaf // FAN**level) for level in range(levels)] for leaf in range(n)]


def build(leaves: DataFrame, levels: int = LEVELS) -> list[DataFrame]:
    """The blocks of all trees, one table for each round.

    ``leaves`` has ``tree``, its number of leaves ``n``, the leaf's place ``at``, its
    ``digest`` and any other columns. A block is one row with its leaves, log and root.
    """
    rounds, size = [], FAN**levels
    while True:
        rounds.append(materialize(_blocks(leaves, levels), "manifest-blocks"))
        more = rounds[-1].where(F.col("n") > size)
        if more.isEmpty():
            return rounds
        leaves = more.select("tree", F.ceil(F.col("n") / size).alias("n"), F.col("block").alias("at"), F.col("root").alias("digest"))


def _blocks(leaves: DataFrame, levels: int) -> DataFrame:
    others = [c for c in leaves.columns if c not in ("tree", "n", "at")]
    grouped = leaves.groupBy("tree", "n", F.floor(F.col("at") / FAN**levels).alias("block"))
    # At most FAN ** levels rows each.
    blocks = grouped.agg(F.array_sort(F.collect_list(F.struct("at", *others))).alias("leaves"))
    schema = StructType(list(blocks.schema) + list(StructType.fromDDL("log string, root string")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = []
            for n, rows in zip(batch.column("n").to_pylist(), batch.column("leaves"), strict=True):
                logs.append(append_log(rows.values.field("digest").to_pylist(), height(n, levels)))
            added = [pa.array(logs, pa.string()), pa.array([log[-DIGEST:] for log in logs], pa.string())]
            yield pa.RecordBatch.from_arrays(batch.columns + added, names=schema.names)

    return blocks.mapInArrow(write, schema)


def roots(rounds: list[DataFrame], levels: int = LEVELS) -> DataFrame:
    """``tree, root`` of every tree."""
    found = [blocks.where(F.col("n") <= FAN**levels).select("tree", "root") for blocks in rounds]
    for more in found[1:]:
        found[0] = found[0].unionByName(more)
    return found[0]


def proofs(rounds: list[DataFrame], above: DataFrame | None = None, levels: int = LEVELS) -> DataFrame:
    """Every leaf of the first round with its ``proof`` and the ``roots`` over it, the nearest first.

    ``above`` continues them over the trees' roots, with one row for each tree: ``tree, proof, roots``.
    """
    upper = None
    for blocks in reversed(rounds):
        tops = blocks.where(F.col("n") <= FAN**levels).withColumn("roots", F.array("root")).withColumn("proof", F.array().cast(STEPS))
        if above is not None:
            ends = above.select(F.col("tree").alias("_tree"), F.col("proof").alias("_proof"), F.col("roots").alias("_roots"))
            tops = tops.join(ends, F.col("tree").eqNullSafe(F.col("_tree")))
            tops = tops.withColumn("proof", F.col("_proof")).withColumn("roots", F.concat("roots", "_roots")).drop("_tree", "_proof", "_roots")
        if upper is not None:
            inner = upper.select(F.col("tree").alias("_tree"), F.col("at").alias("_at"), "proof", "roots")
            same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_at"))
            tops = tops.unionByName(blocks.where(F.col("n") > FAN**levels).join(inner, same).drop("_tree", "_at"))
        upper = _leaf_proofs(tops, levels)
    return upper


def _leaf_proofs(blocks: DataFrame, levels: int) -> DataFrame:
    fields = [f for f in blocks.schema["leaves"].dataType.elementType]
    fixed = [blocks.schema[c] for c in ("tree", "proof", "roots")]
    schema = StructType(fixed + fields + list(StructType.fromDDL(f"_steps {STEPS}")))
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                leaves, n = batch.column("leaves")[i].values, batch.column("n")[i].as_py()
                found = steps(batch.column("log")[i].as_py(), len(leaves), height(n, levels))
                for start in range(0, len(leaves), SLICE):
                    part = leaves.slice(start, SLICE)
                    same = [batch.column(f.name).take(pa.array([i] * len(part))) for f in fixed]
                    yield pa.RecordBatch.from_arrays(
                        same + part.flatten() + [pa.array(found[start : start + SLICE], kind)], names=schema.names
                    )

    made = blocks.select("tree", "proof", "roots", "n", "leaves", "log").mapInArrow(read, schema)
    return made.withColumn("proof", F.concat("_steps", "proof")).drop("_steps")


def prove(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Every row with its ``proof`` and ``roots``: its source's root, then the dataset's.

    ``rows`` has ``source``, ``doc_id``, ``digest`` and any other columns but ``tree``, ``n`` and ``at``.
    """
    stored = materialize(rows, "leaves")
    placed = numbered(stored, [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest").asc()], "_place")
    sources = placed.groupBy("source").agg(F.min("_place").alias("_first"), F.count("*").alias("n"))
    sources = broadcast_if_small(sources.withColumnRenamed("source", "tree"), "sources", MOST_SOURCES)
    leaves = placed.join(sources, F.col("source").eqNullSafe(F.col("tree"))).withColumn("at", F.col("_place") - F.col("_first"))
    rounds = build(leaves.drop("source", "_place", "_first"), levels)
    tops = materialize(roots(rounds, levels).select(F.col("tree").alias("source"), F.col("root").alias("digest")), "subroots")
    order = numbered(tops, [F.col("source").asc_nulls_first()])
    top_rounds = build(order.select(F.lit(0).alias("tree"), F.lit(tops.count()).alias("n"), "at", "digest", "source"), levels)
    above = proofs(top_rounds, levels=levels).drop("tree").withColumnRenamed("source", "tree")
    return proofs(rounds, above, levels).withColumnRenamed("tree", "source").drop("at")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]).cast("binary"), 256))


def proof_text(proof: Column) -> Column:
    """The digests of a proof, level by level, from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
