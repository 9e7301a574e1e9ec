"""Quality classifier: averaged subword embeddings with a softmax output.

A text is the mean of learned vectors of its words and character n-grams, found by
hash; a word that repeats one just before it counts as one shared feature instead. A linear
softmax layer turns the mean into the probability that the text is good. Vectors and
layer are trained together by stochastic gradient descent in one task, from a bounded
sample of labelled texts, and every whole text is then scored where it lies.

Since the output layer is linear, a feature's vector times the layer is one number. Only
these numbers, a table of fixed size, are sent to the executors.

Edge cases: a null or empty text gets the score of the layer's constant term. Rows with
a null label aren't learned from. Without labelled rows every score is 0.5; with one
class only, scores lean to it. Extra columns are kept, except one named ``score``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.llm.batches import add_columns, chunks, text_buffers
from gwaspark.llm.tokens import BYTE_VALUES, SPACE, Sums, words

BITS = 18
NGRAMS = (3, 4)
DIMENSIONS, EPOCHS, RATE = 8, 6, 0.2
MOST_EXAMPLES = 4000


def features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text index, hash bucket) of all words, repeats and character n-grams, kind by kind.

    An n-gram lies in one word and may take in the white space on either side of it. A
    word equal to one of the two words before it has the repeat feature and no other.
    """
    sums = Sums(BYTE_VALUES[data])
    bucket = lambda hashes: (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    starts, ends, first = words(data, offsets)
    hashes = sums.stretch(starts, ends)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    again = np.zeros(len(hashes), bool)
    for back in (1, 2):
        again[back:] |= (hashes[back:] == hashes[:-back]) & (text[back:] == text[:-back])
    yield text[~again], bucket(hashes[~again])
    yield text[again], np.full(again.sum(), 1 << BITS)
    repeated = np.zeros(len(data) + 1, np.int8)
    repeated[starts[again]] += 1
    repeated[ends[again]] -= 1
    repeated = np.cumsum(repeated[:-1], dtype=np.int8) > 0
    character = np.flatnonzero((data & 0xC0) != 0x80)
    owner = np.searchsorted(offsets, character, "right") - 1
    blanks = np.concatenate(([0], np.cumsum(SPACE[data[character]])))
    border = np.append(character, len(data))
    for n in NGRAMS:
        at = np.arange(max(0, len(character) - n + 1))
        at = at[(blanks[at + n - 1] == blanks[at + 1]) & (owner[at] == owner[at + n - 1])]
        at = at[~repeated[character[at + 1]]]
        yield owner[at], bucket(sums.stretch(border[at], border[at + n]))


def _examples(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text its distinct buckets and their shares of all its features."""
    kinds = list(features(*text_buffers(texts)))
    owner, bucket = np.concatenate([o for o, _ in kinds]), np.concatenate([b for _, b in kinds])
    pairs, counts = np.unique(owner << (BITS + 1) | bucket, return_counts=True)
    cuts = np.searchsorted(pairs >> (BITS + 1), np.arange(len(texts) + 1))
    return [
        ((pairs[a:b] & ((1 << (BITS + 1)) - 1)).astype(np.int32), counts[a:b] / max(1, counts[a:b].sum()))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True)
    ]


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> np.ndarray:
    """The weight of each bucket and, last, the constant, for the log odds of label 1."""
    random = np.random.default_rng(3)
    size = (1 << BITS) + 1
    vectors = random.uniform(-1, 1, (size, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = random.uniform(-1, 1, (DIMENSIONS + 1, 2)).astype(np.float32)
    seen, seen_layer = np.full(size, 1e-8, np.float32), np.full(layer.shape, 1e-8, np.float32)
    for _ in range(EPOCHS):
        for i in random.permutation(len(examples)):
            bucket, share = examples[i]
            mean = np.append(share @ vectors[bucket], 1.0)
            odds = mean @ layer
            error = -np.exp(odds - odds.max()) / np.exp(odds - odds.max()).sum()
            error[labels[i]] += 1
            # Steps shrink with the gradients a weight has had, so rare features learn as fast as common ones.
            toward = np.outer(share, layer[:-1] @ error)
            seen[bucket] += (toward**2).mean(axis=1)
            vectors[bucket] += RATE * toward / np.sqrt(seen[bucket])[:, None]
            change = np.outer(mean, error)
            seen_layer += change**2
            layer += RATE * change / np.sqrt(seen_layer)
    difference = layer[:, 1] - layer[:, 0]
    return np.append(vectors @ difference[:-1], difference[-1]).astype(np.float32)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, labels = [], []
    for batch in batches:
        for part in chunks(batch, "text"):
            examples += _examples(part.column("text"))
            labels += part.column("label").to_pylist()
    if examples:
        yield pa.RecordBatch.from_arrays([pa.array([fit(examples, labels).tobytes()], pa.binary())], names=["weights"])


def train_on_labels(documents: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> np.ndarray:
    """Weights learned from ``documents`` (doc_id, text) that ``labels`` (doc_id, quality) marks 0 or 1.

    At most about ``most`` labelled rows are used, chosen by a hash of their id.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    share = min(1.0, most / max(1, labels.count()))
    chosen = F.broadcast(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    rows = documents.join(chosen, "doc_id").select("doc_id", "text", "label")
    found = rows.repartition(1).sortWithinPartitions("doc_id").mapInArrow(_train, "weights binary").collect()
    return np.frombuffer(found[0].weights, np.float32) if found else np.zeros((1 << BITS) + 2, np.float32)


def score(documents: DataFrame, weights: np.ndarray, column: str = "text") -> DataFrame:
    """``documents`` with ``score``, the probability from 0 to 1 that a text is good."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def start():
        table, constant = sent.value[:-1].astype(np.float64), float(sent.value[-1])

        def rate(texts: pa.Array) -> list[pa.Array]:
            total, count = np.zeros(len(texts)), np.zeros(len(texts))
            for owner, bucket in features(*text_buffers(texts)):
                total += np.bincount(owner, table[bucket], len(texts))
                count += np.bincount(owner, minlength=len(texts))
            odds = total / np.maximum(count, 1) + constant
            return [pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))]

        return rate

    return add_columns(documents, column, "score double", start)
