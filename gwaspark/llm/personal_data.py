"""Personal data in texts: fixed patterns, and a trained character model that adds spans.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers in their
usual forms. A bidirectional LSTM with CRF transitions finds them in other forms, such as
a phone number without its country code. It is trained in one task, on labelled spans:
those that the patterns find in a bounded sample of texts, and invented ones in usual and
unusual forms that are put between the words of those texts.

All four kinds hold a digit or an ``@``, so only the surroundings of such characters are
read by the model. They are cut into overlapping windows; where windows overlap, their tag
scores are averaged, with more weight far from a window's edge, and the tags of the whole
stretch are then decoded at once. A span of the model counts if it is well formed for its
kind and doesn't touch a span of the patterns, which always stay.

Spans are counted in characters (code points), with the end exclusive. Edge cases: a null
or empty text has no spans. Repeated rows get the same spans. Extra columns are kept,
except those named like an output column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.llm.batches import add_columns
from gwaspark.llm.sequence_tagger import Tagger, character_ids

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
WINDOW, STRIDE = 96, 48
SAMPLE, STEPS, EXAMPLES = 400, 260, 1500
SPANS = "spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"
Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def well_formed(kind: str, text: str) -> bool:
    """Whether a stretch of text can be of this kind."""
    digits = _digits(text)
    if kind == "email":
        name, _, host = text.partition("@")
        return any(c.isalnum() for c in name) and any(c.isalpha() for c in host) and "." in host
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits) and not re.search(r"[^0-9 ./-]", text)
    return 9 <= len(digits) <= 15 and not re.search(r"[^0-9+() ./-]", text)


def pattern_spans(text: str) -> list[Span]:
    """Spans by kind, then start; matches of a kind don't overlap."""
    if not SIGNAL.search(text):
        return []
    found: list[Span] = []
    end = 0
    for at in (m.start() for m in re.finditer("@", text)):
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (match := DOMAIN.match(text, at)):
            end = match.end()
            found.append(("email", start, end))
    for match in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in match[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if 13 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append(("card", *match.span()))
    for match in PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _invented(kind: str, random: np.random.Generator) -> str:
    """An invented value, in a usual or an unusual form."""
    number = lambda n: "".join(map(str, random.integers(0, 10, n)))
    word = lambda: "".join(chr(97 + i) for i in random.integers(0, 26, random.integers(2, 9)))
    form = lambda *forms: forms[random.integers(len(forms))]
    if kind == "email":
        return f"{word()}{form('', '.', '_')}{form('', number(2))}{form('@', '@', ' @ ', '@ ')}{word()}{form('.', '.', ' . ')}{form('com', 'org', 'de')}"
    if kind == "ip":
        return form(".", ".", " . ", ",").join(str(i) for i in random.integers(0, 256, 4))
    if kind == "card":
        digits = number(15)
        digits += next(c for c in "0123456789" if passes_luhn(digits + c))
        return form("", "", " ", "-", ".", "/").join(digits[i : i + 4] for i in range(0, 16, 4))
    area, first, last = number(3), number(3), number(4)
    return form("+1 ", "+44 ", "", "") + form(f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"{area} {first} {last}")


def _labelled(texts: list[str], count: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of the texts with values put in, and their tags: 0, or 1 + 2 * kind (+ 1 inside)."""
    random = np.random.default_rng(2)
    ids, tags = np.zeros((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for n in range(count):
        text = texts[random.integers(len(texts))]
        start = int(random.integers(0, max(1, len(text) - WINDOW)))
        text = text[start : start + WINDOW]
        choice = int(random.integers(0, 6))
        known = pattern_spans(text)
        rest = "".join(c for i, c in enumerate(text) if not any(a <= i < b for _, a, b in known))
        if choice < 5 or SIGNAL.search(rest):  # what no pattern explains may be personal data too
            text, known = re.sub(r"\S*[0-9@]\S*", "", text), []
        if choice < 4 or not text:
            gaps = [m.end() for m in re.finditer(r"\s", text[: WINDOW // 2])] or [0]
            gap, value = gaps[random.integers(len(gaps))], _invented(KINDS[choice % 4], random)
            spans = [(KINDS[choice % 4], gap, gap + len(value))]
            text = text[:gap] + value + " " + text[gap:]
        elif choice == 4:  # numbers that are none of the kinds
            value = "".join(map(str, random.integers(0, 10, random.integers(1, 8))))
            text, spans = f"{text[:40]} {value} {text[40:]}", []
        else:
            spans = known
        text = text[:WINDOW]
        ids[n, : len(text)] = character_ids(text)
        for kind, a, b in spans:
            tags[n, a:b] = 2 + 2 * KINDS.index(kind)
            if a < WINDOW:
                tags[n, a] -= 1
    return ids, tags


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    texts = [t for batch in batches for t in batch.column("text").to_pylist() if t] or [""]
    model = Tagger(1 + 2 * len(KINDS))
    model.fit(*_labelled(texts, EXAMPLES), STEPS)
    values = [[w.ravel().tolist() for w in model.weights.values()]]
    yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.list_(pa.float32())))], names=["weights"])


def training_sample(documents: DataFrame, sample: int, id_column: str = "doc_id") -> DataFrame:
    """About ``sample`` rows, chosen by a hash of the id, or of the text where the id is null."""
    share = min(1.0, sample / max(1, documents.count()))
    chance = F.when(F.col(id_column).isNull(), F.xxhash64("text")).otherwise(F.xxhash64(id_column))
    chosen = documents.where(F.pmod(chance, F.lit(1 << 30)) < int(share * (1 << 30)))
    return chosen.select(id_column, "text").distinct()


def train(documents: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id") -> Tagger:
    """A model trained on about ``sample`` texts of ``documents``."""
    rows = training_sample(documents, sample, id_column).repartition(1).sortWithinPartitions(id_column, "text")
    found = rows.select("text").mapInArrow(_train, "weights array<array<float>>").first()
    model = Tagger(1 + 2 * len(KINDS))
    for (name, old), new in zip(model.weights.items(), found.weights, strict=True):
        model.weights[name] = np.array(new, np.float32).reshape(old.shape)
    return model


def _stretches(text: str) -> list[tuple[int, int]]:
    """Stretches within STRIDE characters of a digit or @."""
    out: list[list[int]] = []
    for match in SIGNAL.finditer(text):
        start, end = max(0, match.start() - STRIDE), min(len(text), match.end() + STRIDE)
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def tag_stretches(model: Tagger, stretches: list[str], most: int = 512) -> list[np.ndarray]:
    """Tags of each stretch, decoded over its whole length from the scores of overlapping windows."""
    nearness = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1)).astype(np.float32)
    out: list[np.ndarray] = [np.empty(0, np.int64)] * len(stretches)
    order = sorted(range(len(stretches)), key=lambda i: len(stretches[i]))
    while order:
        length = len(stretches[order[0]])
        size = max(1, min(most, most * WINDOW // max(WINDOW, len(stretches[order[min(most, len(order)) - 1]]))))
        group, order = order[:size], order[size:]
        length = len(stretches[group[-1]])
        windows = max(1, -(-(length - WINDOW) // STRIDE) + 1)
        ids = np.zeros((len(group), STRIDE * (windows - 1) + WINDOW), np.int64)
        for row, i in enumerate(group):
            ids[row, : len(stretches[i])] = character_ids(stretches[i])
        scores = np.zeros((ids.shape[1], len(group), 1 + 2 * len(KINDS)), np.float32)
        weight = np.zeros(ids.shape[1], np.float32)
        cut = np.concatenate([ids[:, start : start + WINDOW] for start in range(0, STRIDE * windows, STRIDE)])
        read = np.concatenate([model.scores(cut[i : i + most]) for i in range(0, len(cut), most)], axis=1)
        for n, start in enumerate(range(0, STRIDE * windows, STRIDE)):
            part = read[:, n * len(group) : (n + 1) * len(group)]
            scores[start : start + WINDOW] += part * nearness[:, None, None]
            weight[start : start + WINDOW] += nearness
        tags = model.decode(scores / weight[:, None, None])
        for row, i in enumerate(group):
            out[i] = tags[row, : len(stretches[i])]
    return out


def _model_spans(text: str, offset: int, tags: np.ndarray) -> list[Span]:
    """Well-formed spans of a tagged stretch of ``text``."""
    found, start = [], None
    for i, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and tag != 2 * kind + 2:
            a, b = offset + start, offset + i
            value = text[a:b]
            a, b = a + len(value) - len(value.lstrip()), b - len(value) + len(value.rstrip())
            if well_formed(KINDS[kind], text[a:b]):
                found.append((KINDS[kind], a, b))
            start = None
        if tag % 2:
            start, kind = i, tag // 2
    return found


def find_spans(model: Tagger, texts: list[str]) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text, by kind and start; the last value tells whether a pattern found it."""
    fixed = [pattern_spans(t) for t in texts]
    where = [(i, a, b) for i, t in enumerate(texts) for a, b in _stretches(t)]
    added: list[list[Span]] = [[] for _ in texts]
    taken = [bytearray(len(t)) for t in texts]
    for marks, spans in zip(taken, fixed, strict=True):
        for _, a, b in spans:
            marks[a:b] = b"\1" * (b - a)
    for (i, a, _), tags in zip(where, tag_stretches(model, [texts[i][a:b] for i, a, b in where]), strict=True):
        added[i] += [s for s in _model_spans(texts[i], a, tags) if not any(taken[i][s[1] : s[2]])]
    rank = lambda s: (KINDS.index(s[0]), s[1])
    return [sorted([(*s, True) for s in f] + [(*s, False) for s in more], key=rank) for f, more in zip(fixed, added, strict=True)]


def masked(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join([*out, text[end:]])


def find(documents: DataFrame, model: Tagger, column: str = "text") -> DataFrame:
    """``documents`` with ``spans``: kind, start, end and whether a pattern found it."""
    sent = documents.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def start():
        names = ("kind", "start", "end", "by_pattern")
        return lambda texts: [
            pa.array([[dict(zip(names, s, strict=True)) for s in spans] for spans in find_spans(sent.value, [t or "" for t in texts.to_pylist()])], kind)
        ]

    return add_columns(documents, column, SPANS, start)


def mask(documents: DataFrame, model: Tagger, column: str = "text") -> DataFrame:
    """``documents`` with the personal data of ``column`` replaced by names such as ``[EMAIL]``."""
    sent, order = documents.sparkSession.sparkContext.broadcast(model), documents.columns

    def clean(texts: pa.Array) -> list[pa.Array]:
        values = texts.to_pylist()
        spans = find_spans(sent.value, [t or "" for t in values])
        return [pa.array([t and masked(t, s) for t, s in zip(values, spans, strict=True)], pa.string())]

    return add_columns(documents, column, f"`{column}` string", lambda: clean).select(order)
