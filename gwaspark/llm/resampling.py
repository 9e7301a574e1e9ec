"""Importance resampling: draw the documents that are most like a target collection.

A text's features are its runs of one to ``longest`` words, hashed to buckets. Both
collections are counted by bucket; a bucket's gain is the logarithm of how much likelier
it is in the target. A document's weight is the mean gain of its features, and Gumbel noise
from a hash of its id turns the highest scores into a sample drawn by weight without
replacement. The same ids and texts always give the same sample.

A batch of texts is joined with separators, one regular expression pass finds all words,
and the texts' offsets tell which runs of words lie within one text. Only one counter for
each bucket leaves a task.

Edge cases: a null or empty text has no features and weight 0. Rows with a null id share one
noise value, and come first among equal scores. Repeated rows count as often as they occur
and are drawn one by one. Without documents nothing is drawn; without target texts every
bucket counts as unseen there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.llm.batches import add_columns, chunks, text_buffers
from gwaspark.llm.numbering import numbered
from gwaspark.llm.tokens import LOWER
from gwaspark.session import materialize

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
SEPARATOR = 0


def features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each feature's bucket and text, and the number of words of each text."""
    data, offsets = text_buffers(texts)
    # One separator after each text; it is no part of a word.
    starts = offsets[:-1] + np.arange(len(texts))
    joined = np.full(len(data) + len(texts), SEPARATOR, np.uint8)
    kept = np.ones(len(joined), bool)
    kept[offsets[1:] + np.arange(len(texts))] = False
    joined[kept] = LOWER[data]
    joined = joined.tobytes()
    found = [(m.start(), m.group()) for m in WORD.finditer(joined)]
    words = [word for _, word in found]
    text = np.searchsorted(starts, np.fromiter((at for at, _ in found), np.int64, len(found)), "right") - 1
    hashes = [crc32(word) for word in words]
    all_buckets, all_texts = [np.array(hashes, np.int64) % buckets], [text]
    for size in range(2, longest + 1):
        hashes = [crc32(b" " + word, before) for before, word in zip(hashes, words[size - 1 :], strict=False)]
        within = text[: len(hashes)] == text[size - 1 :]
        all_buckets.append(np.array(hashes, np.int64)[within] % buckets)
        all_texts.append(text[: len(hashes)][within])
    return np.concatenate(all_buckets), np.concatenate(all_texts), np.bincount(text, minlength=len(texts))


def bucket_counts(table: DataFrame, column: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """How many features of all texts fall in each bucket that occurs: ``bucket, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in chunks(batch, column):
                total += np.bincount(features(part.column(column), longest, buckets)[0], minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "n"])

    counted = table.select(column).mapInArrow(count, "bucket long, n long")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(source: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Per bucket: a thousand times the logarithm of its share in the target over its share in the source."""
    counts = np.zeros((2, buckets))
    for row, table in enumerate((source, target)):
        # At most one row for each bucket.
        for bucket, n in table.select("bucket", "n").collect():
            counts[row, bucket] = n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))).astype(np.int64)


def weigh(table: DataFrame, gain: np.ndarray, column: str = "text", longest: int = 1) -> DataFrame:
    """``table`` with ``n_words``, ``n_features`` and ``weight``, the floored mean gain of its features."""
    shared = table.sparkSession.sparkContext.broadcast(gain)

    def weights(texts: pa.Array) -> list[pa.Array]:
        bucket, text, n_words = features(texts, longest, len(shared.value))
        n = np.bincount(text, minlength=len(texts))
        total = np.zeros(len(texts), np.int64)
        np.add.at(total, text, shared.value[bucket])
        return [pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))]

    return add_columns(table, column, "n_words long, n_features long, weight long", lambda: weights)


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Every document's ``doc_id, n_features, weight, score`` and its ``rank`` in the sample, null if not drawn.

    The sample holds ``percent`` of the documents with at least ``least_words`` words.
    """
    source_counts = bucket_counts(documents, "text", longest, buckets)
    gain = gains(source_counts, bucket_counts(target, "text", longest, buckets), buckets)
    weighed = weigh(documents.select("doc_id", "text"), gain, "text", longest).drop("text")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise), "scores")
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    ordered = numbered(scored, [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc()])
    rank = F.when(F.col("at") < drawn, F.col("at") + 1)
    return ordered.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
