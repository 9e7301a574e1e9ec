"""Benchmark decontamination: BM25 search of test items by training passages, then a check.

The test items are the indexed side. Every training text is cut into overlapping
passages, each long enough to hold any whole item, and each passage is a query. An item's
BM25 weights are divided by its score for its own text, so a score is the share of the
item that the passage covers, and one threshold suits short and long items.

All items above the threshold are found, most without scoring (block-max WAND):

* the best weight of each term in each block of items bounds all scores of the block;
* common terms add at most a small, known share to any item of a block, so the bound needs
  only the postings of rare terms, and is computed for many passages at once;
* only passages with a hopeful block are scored, and only against such blocks.

A found item counts as a leak if enough of its question, by five-word shingles, and enough
of the words of its answer stand in the passage. The answer is the item's last sentence;
an item of one sentence is all question.

Items with fewer words than a shingle are found by their whole sequence of words, which
must occur in the text; their score and overlaps are then 1.

Items are taken in shards of bounded size. How rare each word is, and how long items are on
average, is counted over all items, so scores don't depend on the shards.

Edge cases: null and empty texts hold no leak. Items without a word aren't searched.
Repeated items, and those with a null id, are each reported. Case and punctuation don't
matter. Extra columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.llm.batches import chunks, text_buffers
from gwaspark.llm.tokens import PUNCTUATION, Sums, word_hashes, words
from gwaspark.session import materialize

SHARD_ITEMS, BLOCK_ITEMS = 20_000, 8
K1, B = 1.2, 0.75
COMMON_SHARE = 0.25
SHINGLE = 5
RESULT = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and each text's first word."""
    data, offsets = text_buffers(texts)
    starts, ends, first = words(data, offsets, PUNCTUATION)
    return word_hashes(data, starts, ends), first


def _shingles(terms: np.ndarray) -> np.ndarray:
    start = np.arange(max(0, len(terms) - SHINGLE + 1))
    return np.unique(Sums(terms).stretch(start, start + SHINGLE))


def split_item(text: str) -> tuple[str, str]:
    """Question and answer: the last sentence is the answer if there are several."""
    parts = [p for p in re.split(r"(?<=[.?!])\s+|\n+", text) if p.strip()]
    return (" ".join(parts[:-1]), parts[-1]) if len(parts) > 1 else (text, "")


def _spans(start: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Places of all postings of the terms, one term after the other."""
    count = start[terms + 1] - start[terms]
    return np.repeat(start[terms] - np.cumsum(count) + count, count) + np.arange(count.sum())


class Frequencies(NamedTuple):
    """In how many of the searched items each word occurs, their number and their mean length."""

    terms: np.ndarray
    items: np.ndarray
    total: int
    mean_length: float


class ItemIndex:
    """Postings of BM25 weights by term, in item order, with the best weight per block of items."""

    def __init__(self, items: list[tuple[int | None, str]], known: Frequencies | None = None) -> None:
        terms, first = _terms(pa.array([t for _, t in items], pa.string()))
        whole = [terms[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
        self.short: dict[int, dict[int, list[int | None]]] = {}
        for (item, _), t in zip(items, whole, strict=True):
            if 0 < len(t) < SHINGLE:
                sequence = int(Sums(t).stretch(np.array([0]), np.array([len(t)]))[0])
                self.short.setdefault(len(t), {}).setdefault(sequence, []).append(item)
        chosen = [i for i, t in enumerate(whole) if len(t) >= SHINGLE]
        self.ids = [items[i][0] for i in chosen]
        self.longest = max((len(whole[i]) for i in chosen), default=0)
        if not chosen:
            return
        self.parts = []
        for i in chosen:
            split, at = _terms(pa.array(split_item(items[i][1])))
            question = _shingles(split[: at[1]])
            self.parts.append((question if len(question) else _shingles(whole[i]), np.unique(split[at[1] :])))
        lengths = np.array([len(whole[i]) for i in chosen])
        every, owner = np.concatenate([whole[i] for i in chosen]), np.repeat(np.arange(len(chosen)), lengths)
        self.vocabulary, term = np.unique(every, return_inverse=True)
        pairs, counts = np.unique(term * len(chosen) + owner, return_counts=True)
        term, self.item = pairs // len(chosen), pairs % len(chosen)
        frequency, total, mean_length = np.bincount(term), len(chosen), lengths.mean()
        if known:
            frequency, total, mean_length = known.items[np.searchsorted(known.terms, self.vocabulary)], known.total, known.mean_length
        rarity = np.log1p((total - frequency + 0.5) / (frequency + 0.5))
        self.weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[self.item] / mean_length))
        self.weight /= np.bincount(self.item, self.weight)[self.item]
        self.start = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))
        # The most frequent terms that together make up at most COMMON_SHARE of any item.
        place = np.empty(len(frequency), np.int64)
        place[np.argsort(-frequency, kind="stable")] = np.arange(len(frequency))
        order = np.lexsort((place[term], self.item))
        sums = np.cumsum(self.weight[order])
        before = np.concatenate(([0.0], sums))[np.searchsorted(self.item[order], self.item[order])]
        common = place < place[term[order]][sums - before > COMMON_SHARE].min(initial=len(place))
        self.rare = np.append(~common, False)
        blocks = self.item // BLOCK_ITEMS
        share = np.bincount(self.item, self.weight * common[term])
        self.common_share = np.maximum.reduceat(share, np.arange(0, len(share), BLOCK_ITEMS))
        _, at = np.unique(term * (blocks.max() + 1) + blocks, return_index=True)
        self.block, self.block_best = blocks[at], np.maximum.reduceat(self.weight, at)
        self.block_start = np.searchsorted(term[at], np.arange(len(self.vocabulary) + 1))

    def lookup(self, terms: np.ndarray) -> np.ndarray:
        """Numbers of the terms; those in no item get the number after the last."""
        at = np.minimum(np.searchsorted(self.vocabulary, terms), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == terms, at, len(self.vocabulary))

    def hopeful(self, number: np.ndarray, start: np.ndarray, end: np.ndarray, least: float) -> np.ndarray:
        """The passages of term numbers for which some block's bound reaches ``least``.

        Passages overlap so that a word is in two at most.
        """
        at = np.flatnonzero(self.rare[number])
        last = np.searchsorted(start, at, "right") - 1
        passage, at = np.concatenate((last, last - 1)), np.concatenate((at, at))
        inside = (passage >= 0) & (at < end[passage])
        terms = len(self.rare)
        pairs = np.unique(passage[inside] * terms + number[at[inside]])
        passage, entry = pairs // terms, _spans(self.block_start, pairs % terms)
        count = np.diff(self.block_start)[pairs % terms]
        blocks = len(self.common_share)
        cells, cell = np.unique(np.repeat(passage, count) * blocks + self.block[entry], return_inverse=True)
        bound = np.bincount(cell, self.block_best[entry], len(cells)) + self.common_share[cells % blocks]
        return np.unique(cells[bound >= least] // blocks)

    def search(self, terms: np.ndarray, least: float) -> list[tuple[int, float]]:
        """All items that distinct ``terms`` cover to at least ``least``, with their scores."""
        at = _spans(self.block_start, terms)
        bound = np.bincount(self.block[at], self.block_best[at])
        hopeful = bound >= least
        if not hopeful.any():
            return []
        at = _spans(self.start, terms)
        at = at[hopeful[self.item[at] // BLOCK_ITEMS]]
        scores = np.bincount(self.item[at], self.weight[at])
        return [(int(i), float(scores[i])) for i in np.flatnonzero(scores >= least)]


    def short_items(self, terms: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int | None]]:
        """Each text that holds the whole word sequence of a short item, with the item's id."""
        sums = Sums(terms) if self.short else None
        for size, sequences in self.short.items():
            start = np.arange(max(0, len(terms) - size + 1))
            text = np.searchsorted(first, start, "right") - 1
            within = start + size <= first[text + 1]
            found = sums.stretch(start[within], start[within] + size)
            hits = np.isin(found, np.array(list(sequences), np.uint64))
            pairs = np.unique(np.stack([text[within][hits].astype(np.uint64), found[hits]]), axis=1)
            for at, sequence in pairs.T.tolist():
                yield from ((at, item) for item in sequences[sequence])


def _find(sent, least: float, question_least: float, answer_least: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(*sent.value)
        step, margin = max(1, index.longest), 1e-9
        for batch in batches:
            rows: dict[tuple[int, int], tuple[float, float, float]] = {}
            short: set[tuple[int, int]] = set()
            for part in chunks(batch, "text"):
                terms, first = _terms(part.column("text"))
                if index.short:
                    ids = part.column("doc_id").to_pylist()
                    short.update((ids[text], item) for text, item in index.short_items(terms, first))
                if not index.ids:
                    continue
                number = index.lookup(terms)
                count = np.diff(first)
                passages = np.maximum(1, -(-count // step) - 1)
                text = np.repeat(np.arange(len(count)), passages)
                start = first[text] + step * (np.arange(len(text)) - np.repeat(np.cumsum(passages) - passages, passages))
                end = np.minimum(start + 2 * step, first[text + 1])
                ids = part.column("doc_id").to_pylist()
                for p in index.hopeful(number, start, end, least - margin):
                    known = np.unique(number[start[p] : end[p]])
                    known = known[known < len(index.vocabulary)]
                    found = index.search(known, least - margin) if len(known) else []
                    shingles = _shingles(terms[start[p] : end[p]]) if found else None
                    for item, score in found:
                        question, answer = index.parts[item]
                        asked = float(np.isin(question, shingles).mean())
                        told = float(np.isin(answer, terms[start[p] : end[p]]).mean()) if len(answer) else 1.0
                        if asked >= question_least and told >= answer_least:
                            key = (ids[text[p]], item)
                            rows[key] = max(rows.get(key, (0.0, 0.0, 0.0)), (score, asked, told))
            found = [(d, index.ids[i], *values) for (d, i), values in rows.items()] + [(*pair, 1.0, 1.0, 1.0) for pair in short]
            if found:
                columns = list(zip(*found, strict=True))
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
                names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return find


def _count_words(items: DataFrame) -> tuple[DataFrame, int, float]:
    """For every shard its items' words with the number of all items that hold them; the items' number and mean length."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, first = _terms(batch.column("text"))
            each = [terms[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
            made = [pa.array([np.unique(t).view(np.int64) for t in each], pa.list_(pa.int64())), pa.array([len(t) for t in each])]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), *made], names=["shard", "terms", "words"])

    split_items = items.select("shard", "text").mapInArrow(split, "shard long, terms array<long>, words long")
    stored = materialize(split_items.where(F.col("words") >= SHINGLE), "item-words")
    terms = stored.select("shard", F.explode("terms").alias("term"))
    counted = terms.groupBy("term").agg(F.count("*").alias("items"))
    total, mean = stored.agg(F.count("*"), F.avg("words")).first()
    return materialize(terms.distinct().join(counted, "term"), "item-word-counts"), total, mean or 0.0


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    least_score: float = 0.5,
    question_overlap: float = 0.5,
    answer_overlap: float = 0.5,
    shard_items: int = SHARD_ITEMS,
) -> DataFrame:
    """One row per document and test item that leaked into it, with the overlaps that show it.

    ``documents`` has ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    shards = max(1, -(-items.count() // shard_items))
    items = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    counted, total, mean_length = _count_words(items)
    found = []
    for shard in range(shards):
        rows = items.where(F.col("shard") == shard).collect()
        words_met = counted.where(F.col("shard") == shard).select("term", "items").toPandas()
        terms = words_met["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        known = Frequencies(terms[order], words_met["items"].to_numpy(np.int64)[order], total, mean_length)
        sent = context.broadcast((sorted(((r.item_id, r.text) for r in rows), key=lambda r: (r[0] is None, r[0] or 0, r[1])), known))
        found.append(texts.mapInArrow(_find(sent, least_score, question_overlap, answer_overlap), RESULT))
    return reduce(DataFrame.unionAll, found)
