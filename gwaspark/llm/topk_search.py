"""Exact top-k search by inner product, by exhaustive term-at-a-time accumulation.

A vector is a sparse row of integer weights; its positions are the terms. Each task
turns a block of candidate rows into postings (per term: rows and weights). A query
row then adds, for each of its own terms, weight times posting into one dense score
array over the block. A partition of that array finds the block's best, which are
merged into the task's running best of the query; the tasks' winners, ``k`` per query
and task, are ranked at the end by Spark.

Queries are taken in blocks of bounded size, one broadcast and one pass over the
candidates each, so neither the queries nor the candidates have to fit anywhere.

Edge cases: vectors that are null or hold a null take no part. Vectors may differ in
length; missing positions count as 0. Ties go to the smaller id. A query never meets
rows of its own id. Scores are 64-bit integers. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.session import materialize

QUERY_BLOCK_BYTES = 32 << 20
CANDIDATE_ROWS = 8192
RESULT = "query_id long, vec_id long, score long"


def integer_vectors(table: DataFrame, id_column: str, vector_column: str, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``weights``: each component x as floor(scale * x); drops unusable vectors."""
    x = F.col(vector_column)
    usable = x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    )
    weights = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long"))
    return table.where(usable).select(F.col(id_column).cast("long").alias("vec_id"), weights.alias("weights"))


def _postings(weights: pa.Array) -> list[tuple[int, np.ndarray | slice, np.ndarray]]:
    """(term, rows, weights) of a block; rows is a full slice where every row has the term."""
    lengths = weights.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = weights.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    terms = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(terms, kind="stable")
    order = order[values[order] != 0]
    cuts = np.flatnonzero(np.diff(terms[order])) + 1
    groups = np.split(order, cuts) if len(order) else []
    return [(int(terms[g[0]]), slice(None) if len(g) == len(lengths) else rows[g], values[g]) for g in groups]


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        sure, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        room = k - len(sure)
        if len(tied) > room:
            tied = tied[np.argpartition(ids[tied], room - 1)[:room]]
        keep = np.concatenate((sure, tied))
        scores, ids = scores[keep], ids[keep]
    return scores, ids


def _search_block(queries, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted: list[tuple[int, list[tuple[int, int]]]] = queries.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(wanted)
        for batch in batches:
            for start in range(0, batch.num_rows, CANDIDATE_ROWS):
                part = batch.slice(start, CANDIDATE_ROWS)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False)
                postings = {term: (rows, weights) for term, rows, weights in _postings(part.column("weights"))}
                scores = np.empty(len(ids), np.int64)
                for q, (query_id, terms) in enumerate(wanted):
                    scores.fill(0)
                    for term, weight in terms:
                        if term in postings:
                            rows, weights = postings[term]
                            scores[rows] += weight * weights
                    others = ids != query_id
                    found = _best(scores, ids, k) if others.all() else _best(scores[others], ids[others], k)
                    best[q] = _best(np.concatenate((best[q][0], found[0])), np.concatenate((best[q][1], found[1])), k)
        sizes = [len(ids) for _, ids in best]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.repeat(np.array([q for q, _ in wanted], np.int64), sizes)),
                    pa.array(np.concatenate([ids for _, ids in best])),
                    pa.array(np.concatenate([scores for scores, _ in best])),
                ],
                names=["query_id", "vec_id", "score"],
            )

    return search


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``weights`` (array of long). A query with fewer than
    ``k`` candidates returns them all.
    """
    spark = candidates.sparkSession
    queries = materialize(queries.select("vec_id", "weights").distinct(), "queries")
    size = queries.agg(F.count("*"), F.sum(F.size("weights"))).first()
    blocks = max(1, -(-(size[0] * 64 + (size[1] or 0) * 16) // QUERY_BLOCK_BYTES))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        wanted = [(r.vec_id, [(t, w) for t, w in enumerate(r.weights) if w]) for r in rows]
        found.append(
            candidates.select("vec_id", "weights").mapInArrow(_search_block(spark.sparkContext.broadcast(wanted), k), RESULT)
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        reduce(DataFrame.unionAll, found)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
