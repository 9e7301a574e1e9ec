"""Byte-level BPE encoding and decoding with merge rounds over whole batches.

Texts are split into pieces by the vocabulary's pattern. Pieces not met before in the
task are encoded together: their bytes stand in one flat symbol array, and each round
looks every neighbouring pair up by binary search in the sorted pair keys, then merges
the lowest-ranked pair of each piece wherever it occurs in it. Pieces leave the array
when no pair is left. A piece of more than ``LONG`` bytes would keep the rounds going for
it alone, so its pairs wait in a priority queue instead; the ids are the same. Decoding gathers the bytes of all tokens of a batch at once.

Token ids are packed as little-endian unsigned 32-bit integers, the form in which
training loaders map token files.

Edge cases: a null or empty text has no tokens. The text of a special token, such as an
end-of-text mark, becomes that token. Bytes that aren't valid UTF-8 after decoding
become replacement characters. Memory grows with the longest text, not with the table.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

from gwaspark.llm.batches import add_columns, text_buffers

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_RANK = np.iinfo(np.int64).max
MOST_KNOWN = 100_000
LONG = 512


@lru_cache
def _unassigned() -> np.ndarray:
    """Per code point, whether Python's tables lack it; libraries may differ on its class."""
    return np.array([unicodedata.category(chr(c)) == "Cn" for c in range(sys.maxunicode + 1)])


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge ranks and token bytes of a byte-level BPE file."""

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        ids, symbols = file["model"]["vocab"], byte_symbols()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        tokens = [b""] * size
        for token, i in ids.items():
            tokens[i] = bytes(symbols[c] for c in token)
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(symbols.items(), key=lambda x: x[1])], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)[order]
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.marks = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    @cached_property
    def merges(self) -> dict[int, tuple[int, int]]:
        """Rank and merged symbol of each pair key."""
        return dict(zip(self.keys.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True))

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The packed token ids of each piece."""
        data = [p.encode("utf-8", "replace") for p in pieces]
        short = iter(self._encode_together([d for d in data if len(d) <= LONG]))
        return [next(short) if len(d) <= LONG else self._encode_long(d) for d in data]

    def _encode_long(self, data: bytes) -> bytes:
        """The packed ids of one piece; its lowest-ranked, then leftmost pair is merged first."""
        symbols = self.byte_ids[np.frombuffer(data, np.uint8)].tolist()
        size = len(symbols)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue: list[tuple[int, int, int]] = []

        def add(at: int) -> None:
            if at >= 0 and after[at] < size:
                pair = symbols[at] << 32 | symbols[after[at]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], at, pair))

        for at in range(size):
            add(at)
        while queue:
            _, at, pair = heapq.heappop(queue)
            right = after[at]
            if right >= size or symbols[at] << 32 | symbols[right] != pair:
                continue  # one of the two has been merged with another symbol
            symbols[at], symbols[right] = self.merges[pair][1], -1
            after[at] = after[right]
            if after[at] < size:
                before[after[at]] = at
            add(before[at])
            add(at)
        return np.array([s for s in symbols if s >= 0], "<u4").tobytes()

    def _encode_together(self, data: list[bytes]) -> list[bytes]:
        if not data:
            return []
        lengths = np.array([len(d) for d in data])
        symbols = self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]
        owner = np.repeat(np.arange(len(data)), lengths)
        ready: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            pair = (symbols[:-1] << 32) | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
            known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
            rank = np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            ended = lowest == NO_RANK
            ready.append((owner[ended], symbols[ended]))
            merge = np.flatnonzero((rank == lowest) & ~ended)
            if not len(merge):
                break
            # In a run such as "aaaa" the pairs overlap; every other one, from the left, is merged.
            run = np.flatnonzero(np.diff(merge, prepend=-2) != 1)
            offset = np.arange(len(merge)) - np.repeat(run, np.diff(np.append(run, len(merge))))
            merge = merge[offset % 2 == 0]
            symbols[merge] = self.merged[at[merge]]
            keep = ~ended
            keep[merge + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        owner = np.concatenate([o for o, _ in ready])
        order = np.argsort(owner, kind="stable")
        packed = np.concatenate([s for _, s in ready])[order].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner, minlength=len(data))) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    def decode(self, packed: pa.Array) -> pa.Array:
        """The text of each array of packed ids; ids outside the vocabulary have none."""
        data, offsets = text_buffers(packed)
        ids = data.view("<u4").astype(np.int64) if data.flags.aligned else np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
        known = ids < len(self.sizes)
        ids = np.where(known, ids, 0)
        sizes = np.where(known, self.sizes[ids], 0)
        ends = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(self.starts[ids] - ends[:-1], sizes) + np.arange(ends[-1])
        text = pa.py_buffer(self.bytes[source])
        made = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets // 4]), text])
        try:
            return made.cast(pa.large_string()).cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in made.to_pylist()], pa.string())


class Encoder:
    """Encodes chunks of texts and remembers the pieces that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.known = vocabulary, {}

    def _segments(self, text: str) -> list[str]:
        special = any(mark in text for mark in self.vocabulary.special)
        return self.vocabulary.marks.split(text) if special else [text]

    def _pieces(self, text: str, split) -> list[str]:
        parts = self._segments(text)
        if len(parts) == 1:
            return split(text)
        return list(chain.from_iterable([p] if i % 2 else split(p) for i, p in enumerate(parts)))

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        texts = [t or "" for t in texts.to_pylist()]
        pieces = [self._pieces(t, PIECES.findall) for t in texts]
        if len(self.known) > MOST_KNOWN:
            self.known = {}
        special = {k: np.array([v], "<u4").tobytes() for k, v in self.vocabulary.special.items()}
        self.known.update(special)
        new = list(set(chain.from_iterable(pieces)).difference(self.known))
        if _unassigned()[np.frombuffer("".join(new).encode("utf-32-le", "replace"), "<u4")].any():
            library = pre_tokenizers.ByteLevel(add_prefix_space=False)
            by_library = lambda t: [t[a:b] for _, (a, b) in library.pre_tokenize_str(t)]
            pieces = [self._pieces(t, by_library) for t in texts]
            new = list(set(chain.from_iterable(pieces)).difference(self.known))
        if new:
            self.known.update(zip(new, self.vocabulary.encode_pieces(new), strict=True))
        return [pa.array([b"".join(map(self.known.__getitem__, p)) for p in pieces], pa.binary())]


def read_vocabulary(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def encode(table: DataFrame, vocabulary_path: str, column: str = "text") -> DataFrame:
    """``table`` with ``ids``: the packed token ids of ``column``."""
    file = table.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    return add_columns(table, column, "ids binary", lambda: Encoder(Vocabulary(file.value)))


def decode(table: DataFrame, vocabulary_path: str, column: str = "ids") -> DataFrame:
    """``table`` with ``decoded``: the text of the packed token ids in ``column``."""
    file = table.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def start():
        vocabulary = Vocabulary(file.value)
        return lambda packed: [vocabulary.decode(packed)]

    return add_columns(table, column, "decoded string", start)
