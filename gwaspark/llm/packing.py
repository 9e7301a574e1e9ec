"""Pack tokenized documents into as few training sequences of a fixed length as possible.

Documents longer than a sequence are cut into pieces of its length; only their last piece
is shorter. How pieces combine depends on their lengths alone, so the plan is made from the
number of pieces of each length, which never has more rows than a sequence has tokens.

The plan takes the longest length left and fills the gap beside it exactly: with one piece,
else with two, else with three, found by the sums that the available lengths can form. The
combination is repeated as often as its pieces last. Where nothing fits exactly, the longest
piece that fits goes in (best fit) and the smaller gap is tried again. Pieces are then
numbered by length, and each reads its sequence and place from the plan.

Edge cases: a null or empty text is one piece that holds only the end mark. Rows with a null
id and repeated rows are packed like all others. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gwaspark.llm.batches import chunks, text_buffers
from gwaspark.llm.numbering import numbered
from gwaspark.llm.tokens import word_hashes, words
from gwaspark.session import materialize

# Words of ASCII and Latin letters are split here, in the way of the vocabulary's own pattern.
SIMPLE = re.compile("[\x00-\x7fÀ-ÖØ-öø-įı-ſ]*")
PART = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
MOST_KNOWN = 1_000_000
JOINED = 64


class Encoder:
    """Token ids by a vocabulary that lower-cases words and marks their ends.

    Words and their parts are encoded when they are first met. Parts that need no further
    splitting are encoded many at once; the marked ends tell their tokens apart.
    """

    def __init__(self, vocabulary: str) -> None:
        self.whole, self.plain = Tokenizer.from_str(vocabulary), Tokenizer.from_str(vocabulary)
        for tokenizer in (self.whole, self.plain):
            tokenizer.no_truncation()
            tokenizer.no_padding()
        self.plain.normalizer = None
        by_byte = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.plain.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), by_byte])
        ids = self.whole.get_vocab()
        self.last = np.zeros(max(ids.values()) + 1, bool)
        self.last[[i for token, i in ids.items() if token.endswith("</w>")]] = True
        self.marks = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.words: dict[int, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def _each(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.whole.encode_batch_fast(texts, add_special_tokens=False)]

    def _together(self, parts: list[str]) -> list[bytes]:
        joined = [" ".join(parts[i : i + JOINED]) for i in range(0, len(parts), JOINED)]
        encoded = self.plain.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for e in encoded for i in e.ids], "<u4")
        ends = ((np.flatnonzero(self.last[ids]) + 1) * 4).tolist()
        if len(ends) != len(parts):
            return self._each(parts)
        packed = ids.tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def _encode(self, words: list[str]) -> list[bytes]:
        """The packed ids of distinct words without white space in them."""
        marks = [mark for mark in self.marks if mark in " ".join(words)]
        simple = [bool(SIMPLE.fullmatch(w)) and not (marks and any(mark in w for mark in marks)) for w in words]
        split = [PART.findall(w.lower()) if s else [w] for w, s in zip(words, simple, strict=True)]
        if len(self.parts) > MOST_KNOWN:
            self.parts = {}
        for kind, encode in ((True, self._together), (False, self._each)):
            parts = list(set(chain.from_iterable(p for p, s in zip(split, simple, strict=True) if s is kind)).difference(self.parts))
            self.parts.update(zip(parts, encode(parts), strict=True))
        return [b"".join(map(self.parts.__getitem__, p)) for p in split]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's begin; the last offset is the end.

        Words are told apart by 64-bit hashes, so only those that a batch holds for the first time become strings.
        """
        data, offsets = text_buffers(texts)
        starts, ends, first = words(data, offsets)
        hashes, example, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > MOST_KNOWN:
            self.words = {}
        known = list(map(self.words.get, hashes.tolist()))
        new = [i for i, ids in enumerate(known) if ids is None]
        if new:
            whole = data.tobytes()
            spans = zip(starts[example[new]].tolist(), ends[example[new]].tolist(), strict=True)
            for i, ids in zip(new, self._encode([whole[a:b].decode() for a, b in spans]), strict=True):
                known[i] = ids
            self.words.update(zip(hashes[new].tolist(), [known[i] for i in new], strict=True))
        sizes = np.array([len(ids) // 4 for ids in known], np.int64)
        before = np.cumsum(sizes) - sizes
        place = np.concatenate(([0], np.cumsum(sizes[word])))
        source = np.repeat(before[word] - place[:-1], sizes[word]) + np.arange(place[-1])
        return np.frombuffer(b"".join(known), "<u4")[source], place[first]


@lru_cache(1)
def shared_encoder(vocabulary: str) -> Encoder:
    """One encoder for each Python worker, so that tasks share what it has met."""
    return Encoder(vocabulary)


def pieces(documents: DataFrame, vocabulary_path: str, size: int = 2048, end: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's tokens, followed by the ``end`` id."""
    file = documents.sparkSession.sparkContext.broadcast(Path(vocabulary_path).read_text(encoding="utf-8"))
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared_encoder(file.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                ids, offsets = encode(part.column("text"))
                ids = np.insert(ids, offsets[1:], end)
                first = offsets[:-1] + np.arange(part.num_rows)
                total = np.diff(offsets) + 1
                n = -(-total // size)
                row = np.repeat(np.arange(part.num_rows), n)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                length = np.minimum(total[row] - piece * size, size)
                at = (first[row] + piece * size) * 4
                packed = ids.tobytes()
                made = [packed[a:b] for a, b in zip(at.tolist(), (at + length * 4).tolist(), strict=True)]
                columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * size)]
                columns += [pa.array(length), pa.array(made, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids"])

    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


class Lengths:
    """How many pieces of each length are left, and which sums of two lengths they can form."""

    def __init__(self, counts: dict[int, int], size: int) -> None:
        self.left = np.zeros(size + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self.size = size
        self._index()

    def _index(self) -> None:
        """Bit ``s`` of ``ones`` and ``pairs``: one or two available lengths have the sum ``s``."""
        present = np.flatnonzero(self.left).tolist()
        self.ones = sum(1 << length for length in present)
        self.pairs = 0
        for length in present:
            self.pairs |= self.ones << length
        self.pairs &= (2 << self.size) - 1

    def take(self, lengths: list[int], times: int) -> None:
        for length in lengths:
            self.left[length] -= times
        if not self.left[lengths].all():
            self._index()

    def longest(self, limit: int) -> int:
        """The longest available length up to ``limit``, or 0."""
        return (self.ones & ((2 << limit) - 1)).bit_length() - 1 if self.ones & ((2 << limit) - 1) else 0

    def lasts(self, lengths: list[int]) -> int:
        """How often the combination can be taken."""
        return min(int(self.left[length]) // n for length, n in Counter(lengths).items())

    def exact(self, gap: int, used: list[int]) -> list[int] | None:
        """One to three lengths that fill ``gap`` beside the ``used`` ones, the longest first."""
        if self.ones >> gap & 1 and self.lasts([*used, gap]):
            return [gap]
        if self.pairs >> gap & 1 and (pair := self._pair(gap, used)):
            return pair
        first = self.longest(gap - 2) if gap > 2 else 0
        while first * 3 >= gap:
            if self.pairs >> (gap - first) & 1 and (pair := self._pair(gap - first, [*used, first], first)):
                return [first, *pair]
            first = self.longest(first - 1)
        return None

    def _pair(self, total: int, used: list[int], most: int | None = None) -> list[int] | None:
        first = self.longest(min(total - 1, most or total))
        while first * 2 >= total:
            if self.ones >> (total - first) & 1 and self.lasts([*used, first, total - first]):
                return [first, total - first]
            first = self.longest(first - 1)
        return None


def plan(counts: dict[int, int], size: int) -> list[tuple[int, list[int]]]:
    """Combinations of lengths, each with how many sequences use it; together they use every piece once."""
    lengths, combinations = Lengths(counts, size), []
    while first := lengths.longest(size):
        chosen, gap = [first], size - first
        while gap:
            if filling := lengths.exact(gap, chosen):
                chosen += filling
                break
            best = lengths.longest(gap)
            while best and not lengths.lasts([*chosen, best]):
                best = lengths.longest(best - 1)
            if not best:
                break
            chosen.append(best)
            gap -= best
        times = lengths.lasts(chosen)
        lengths.take(chosen, times)
        combinations.append((times, chosen))
    return combinations


def slots(counts: dict[int, int], size: int) -> np.ndarray:
    """The plan by piece: rows of first piece, first sequence and offset, for pieces numbered by length."""
    lengths = sorted(counts)
    following = dict(zip(lengths, np.cumsum([0, *(counts[n] for n in lengths)]).tolist(), strict=False))
    rows, sequence = [], 0
    for times, chosen in plan(counts, size):
        offset = 0
        for length in chosen:
            rows.append((following[length], sequence, offset))
            following[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3).T


def pack(table: DataFrame, size: int = 2048) -> DataFrame:
    """``table`` with the ``sequence_id`` and ``offset`` of each row, from its ``length``.

    No length may exceed ``size``; ``doc_id`` and ``piece`` fix which of equally long rows goes where.
    """
    stored = materialize(table, "pieces")
    counts = {row["length"]: row["count"] for row in stored.groupBy("length").count().collect()}
    placed = numbered(stored, [F.col("length"), F.col("doc_id"), F.col("piece")], "_at")
    plan_rows = table.sparkSession.sparkContext.broadcast(slots(counts, size))
    schema = placed.drop("_at").schema.add("sequence_id", "long").add("offset", "long")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequence, offset = plan_rows.value
        for batch in batches:
            at = batch.column("_at").to_numpy(zero_copy_only=False)
            slot = np.searchsorted(first, at, "right") - 1
            added = [pa.array(sequence[slot] + at - first[slot]), pa.array(offset[slot])]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in schema.names[:-2]] + added, names=schema.names)

    return placed.mapInArrow(assign, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces' ids joined to training sequences."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = packed.groupBy("sequence_id").agg(parts.alias("_parts"))
    ids = F.aggregate("_parts", F.lit(b""), lambda whole, part: F.concat(whole, part["ids"]))
    return joined.select("sequence_id", ids.alias("ids"))
