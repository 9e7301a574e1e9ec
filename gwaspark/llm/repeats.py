"""Exact removal of passages that occur earlier in the corpus, by a depth-limited radix sort.

A window is ``length`` successive tokens (bytes or words) of one text. A token is removed if
some window that covers it also starts earlier: in a text with a smaller id, or earlier in
the same text. Windows are judged on the input, not on what is left.

Sorting all suffixes through ``length`` tokens would bring equal windows together, but would
move every position of the corpus. Here suffixes are told apart by most significant digit
first, and only groups with several members are sorted on:

1. The first digit of a window is the smallest hash of a short stretch in it. Successive
   windows mostly share that stretch, so a run of windows is one record, with a hash of its
   content.
   A digit that stands in one run only is done with: its windows are unique.
2. Runs with equal content are repeats as a whole. Where runs of one digit differ, only
   their stretch of text goes on. It is cut into shorter runs by three further digits, the
   smallest hashes in other orders, which mostly fall on text that the runs don't share.
3. What still differs is told apart by a last digit, a hash of the whole window: equal groups
   are exactly the repeated windows.

Each task first sorts its own records and settles equal ones, so a passage that a third of all
texts share is no hot group. Nor is a line shorter than a window, with other text around it:
where a task sees many contents of one digit, the digit is known to differ. Only a few of them
then meet the digit's other records, to tell them so; the rest are dealt out by content. Equal
runs that don't meet that way are both open, and the next digits compare them. Hashes have 128
bits together.

Edge cases: null, empty and short texts keep everything. Rows that repeat an id are one
document, whose windows don't repeat each other. Rows with a null id keep everything. Extra
columns are ignored. Memory grows with the longest text, not with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from gwaspark.llm.batches import CHUNK_BYTES, add_columns, chunks, text_buffers
from gwaspark.llm.tokens import BYTE_VALUES, Sums, mix, word_hashes, words
from gwaspark.session import materialize

RECORDS = "digit long, content long, doc_id long, start long, windows long, repeat boolean"
SORTED = f"{RECORDS}, differs boolean"
FIELDS = ("digit", "content", "doc_id", "start", "windows")
SORTED_TOGETHER = 400_000
#: So many contents of a digit, at least two, go from each local sort to where the digit is compared.
WITNESSES = 8
#: Orders of the first digit, and of the further ones.
FIRST, FURTHER = (0,), (1, 2, 3)

Tokens = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def byte_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values, starts and ends of all tokens, and each text's first token."""
    at = np.arange(len(data))
    return BYTE_VALUES[data], at, at + 1, offsets


def word_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    starts, ends, first = words(data, offsets)
    return word_hashes(data, starts, ends), starts, ends, first


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` successive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(values: np.ndarray, first: np.ndarray, length: int, orders: tuple[int, ...] = FIRST) -> dict[str, np.ndarray]:
    """Runs of successive windows that share the smallest stretch in each order: owner, start, windows, digit, content."""
    if len(values) < length:
        return {name: np.empty(0, np.int64) for name in ("owner", "start", "windows", "digit", "content")}
    sums, stretch = Sums(values), max(1, length // 6)
    at = np.arange(len(values) - stretch + 1)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(values) - length + 1]
    window = np.flatnonzero(np.arange(len(owner)) + length <= first[owner + 1])
    new, digits = np.diff(window, prepend=-2) != 1, np.zeros(len(window), np.uint64)
    for order in orders:
        hashes = mix(sums.stretch(at, at + stretch) + np.uint64(order))
        least = _sliding_least(hashes, length - stretch + 1)[window]
        # A run ends where the smallest stretch changes or is left behind, so equal windows are in different runs.
        new |= (np.diff(least, prepend=np.uint64(0)) != 0) | (hashes[window - 1] == least)
        digits = mix(digits + least)
    new = np.flatnonzero(new)
    start, count = window[new], np.diff(np.append(new, len(window)))
    return {
        "owner": owner[start], "start": start - first[owner[start]], "windows": count,
        "digit": digits[new].view(np.int64), "content": sums.stretch(start, start + count - 1 + length).view(np.int64),
    }


def _sorted_repeats(records: dict[str, np.ndarray]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The records in order, and which of them repeat an earlier place's content."""
    order = np.lexsort([records[f] for f in ("start", "doc_id", "content", "digit")])
    records = {f: v[order] for f, v in records.items()}
    digit, content = records["digit"], records["content"]
    new = np.ones(len(digit), bool)
    new[1:] = (digit[1:] != digit[:-1]) | (content[1:] != content[:-1])
    earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
    same_place = (records["doc_id"] == records["doc_id"][earliest]) & (records["start"] == records["start"][earliest])
    return records, ~same_place


def _differing(records: dict[str, np.ndarray]) -> np.ndarray:
    """Which of the sorted records, without repeats, follow WITNESSES other contents of their digit."""
    digit, content = records["digit"], records["content"]
    starts = np.diff(digit, prepend=~digit[:1]) != 0
    contents = np.cumsum(starts | (np.diff(content, prepend=~content[:1]) != 0))
    return contents - contents[np.flatnonzero(starts)][np.cumsum(starts) - 1] >= WITNESSES


def _batch(records: dict[str, np.ndarray], repeat: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(records[f]) for f in FIELDS), pa.array(repeat)], names=[*FIELDS, "repeat"])


def _sort_locally(parts: Iterator[dict[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Marks the repeats among the records of a task; they need no comparison with other tasks."""
    held: list[dict[str, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        records, repeat = _sorted_repeats({f: np.concatenate([h[f] for h in held]) for f in FIELDS})
        # A repeat is settled, so it gets a place of its own in the shuffle instead of its hot digit.
        spread = mix((records["doc_id"] * 1_000_003 + records["start"]).view(np.uint64)).view(np.int64)
        differs = _differing(records) & ~repeat
        records["digit"] = np.where(repeat, spread, records["digit"])
        held.clear()
        return _batch(records, repeat).append_column("differs", pa.array(differs))

    for part in parts:
        held.append(part)
        if sum(len(h["start"]) for h in held) >= SORTED_TOGETHER:
            yield flush()
    if held:
        yield flush()


def _first_digits(tokens: Tokens, length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    values, _, _, first = tokens(*text_buffers(part.column("text")))
                    runs = _runs(values, first, length)
                    yield runs | {"doc_id": part.column("doc_id").to_numpy()[runs["owner"]]}

        return _sort_locally(parts())

    return scan


def _open_stretches(tokens: Tokens, length: int):
    """The text of each open run, with its document and place."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _unpacked(batches):
            data, offsets = text_buffers(part.column("text"))
            _, starts, ends, first = tokens(data, offsets)
            runs = part.column("runs")
            owner = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy())
            start, count, digit = (runs.flatten().field(f).to_numpy() for f in ("start", "windows", "digit"))
            begin = first[owner] + start
            text = [data[a:b].tobytes() for a, b in zip(starts[begin], ends[begin + count + length - 2], strict=True)]
            columns = [pa.array(part.column("doc_id").to_numpy()[owner]), pa.array(start), pa.array(digit), pa.array(text, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "digit", "text"])

    return cut


def _further_digits(tokens: Tokens, length: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    values, _, _, first = tokens(*text_buffers(part.column("text")))
                    runs = _runs(values, first, length, FURTHER)
                    doc_id, start, digit = (part.column(c).to_numpy()[runs["owner"]] for c in ("doc_id", "start", "digit"))
                    yield runs | {"doc_id": doc_id, "start": start + runs["start"], "digit": _joint(digit, runs["digit"])}

        return _sort_locally(parts())

    return scan


def _joint(digit: np.ndarray, further: np.ndarray) -> np.ndarray:
    return mix(digit.view(np.uint64) + further.view(np.uint64)).view(np.int64)


def _last_digits(tokens: Tokens, length: int):
    """One record per window that is still open, whose digit takes in the whole window."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[dict[str, np.ndarray]]:
            for batch in batches:
                for part in chunks(batch, "text"):
                    values, _, _, first = tokens(*text_buffers(part.column("text")))
                    sums, runs = Sums(values), part.column("runs")
                    owner = np.repeat(np.arange(len(part)), runs.value_lengths().to_numpy())
                    start, count, digit = (runs.flatten().field(f).to_numpy() for f in ("start", "windows", "digit"))
                    # A document's open runs stand beside each of its stretches; this one holds some of them.
                    begin = start - part.column("start").to_numpy()[owner]
                    here = (begin >= 0) & (begin + count + length - 1 <= np.diff(first)[owner])
                    owner, start, begin, count, digit = (v[here] for v in (owner, start, begin, count, digit))
                    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    owner, begin = np.repeat(owner, count), np.repeat(begin, count) + step
                    window = sums.stretch(first[owner] + begin, first[owner] + begin + length).view(np.int64)
                    yield {
                        "digit": _joint(np.repeat(digit, count), window), "content": window,
                        "doc_id": part.column("doc_id").to_numpy()[owner], "start": np.repeat(start, count) + step,
                        "windows": np.ones(len(window), np.int64),
                    }

        return _sort_locally(parts())

    return scan


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats, and open records: those whose digit has other content too. Reads records in the order of ``place``."""
    held: pa.Table | None = None

    def settle(table: pa.Table) -> pa.RecordBatch:
        known = {f: table[f].to_numpy() for f in ("repeat", "differs")}
        records, repeat = _sorted_repeats({f: table[f].to_numpy() for f in FIELDS} | known)
        repeat |= records.pop("repeat")
        known_to_differ = records.pop("differs")
        digit, content = records["digit"], records["content"]
        first = np.flatnonzero(np.diff(digit, prepend=~digit[:1]) != 0)
        differs = np.minimum.reduceat(content, first) != np.maximum.reduceat(content, first)
        keep = repeat | known_to_differ | np.repeat(differs, np.diff(np.append(first, len(digit))))
        return _batch({f: v[keep] for f, v in records.items()}, repeat[keep])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held else table
        place = table["place"].to_numpy()
        last = int(np.searchsorted(place, place[-1], "left"))
        if last:
            yield settle(table.slice(0, last))
        held = table.slice(last)
    if held:
        yield settle(held)


def _compared(records: DataFrame) -> DataFrame:
    place = F.when(F.col("differs"), F.xxhash64("digit", "content")).otherwise(F.col("digit"))
    together = records.repartition(place).withColumn("place", place).sortWithinPartitions("place")
    return materialize(together.mapInArrow(_compare, RECORDS), "repeats")


def _remove(tokens: Tokens, length: int, joiner: bytes):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _unpacked(batches):
            data, offsets = text_buffers(part.column("text"))
            _, starts, ends, first = tokens(data, offsets)
            runs = part.column("runs")
            owner = np.repeat(np.arange(len(part)), runs.value_lengths().fill_null(0).to_numpy())
            start, count = (runs.flatten().field(f).to_numpy() for f in ("start", "windows"))
            change = np.zeros(first[-1] + 1, np.int64)
            np.add.at(change, first[owner] + start, 1)
            np.add.at(change, first[owner] + start + count - 1 + length, -1)
            removed = np.cumsum(change)[:-1] > 0
            kept, spans, gone = [], [], []
            for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
                out = removed[a:b]
                gone.append(int(out.sum()))
                spans.append(int((np.diff(out.astype(np.int8), prepend=0) == 1).sum()))
                if joiner:
                    kept.append(joiner.join(data[starts[i] : ends[i]].tobytes() for i in np.flatnonzero(~out) + a))
                else:
                    kept.append(data[a:b][~out].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(first)), pa.array(gone, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_id", "n_tokens", "n_removed", "n_spans", "kept"],
            )

    return remove


def _packed(texts: DataFrame) -> DataFrame:
    """Texts compressed for their way through a shuffle."""

    def start():
        packer = ZstdCompressor(level=3)
        return lambda t: [pa.array([packer.compress(x.encode("utf-8", "replace")) for x in t.fill_null("").to_pylist()], pa.binary())]

    return add_columns(texts, "text", "packed binary", start).drop("text")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with ``packed`` unpacked to ``text``."""
    unpacker = ZstdDecompressor()
    for batch in batches:
        for part in chunks(batch, "packed", CHUNK_BYTES // 4):
            text = pa.array([unpacker.decompress(x) for x in part.column("packed").to_pylist()], pa.binary())
            yield part.append_column("text", text)


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "digit")).alias("runs"))


def remove_repeats(documents: DataFrame, tokens: Tokens, length: int, joiner: bytes = b"") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, per row.

    ``tokens`` is ``byte_tokens`` or ``word_tokens``; ``kept`` holds the UTF-8 bytes of the
    tokens that stay, with ``joiner`` between them. It needn't be valid UTF-8 for bytes.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    packed = _packed(texts)
    runs = _compared(known.mapInArrow(_first_digits(tokens, length), SORTED))
    open_texts = packed.join(_by_document(runs.where("not repeat")), "doc_id").select("doc_id", "packed", "runs")
    stretches = open_texts.mapInArrow(_open_stretches(tokens, length), "doc_id long, start long, digit long, text binary")
    stretches = materialize(stretches, "open-stretches")
    shorter = _compared(stretches.mapInArrow(_further_digits(tokens, length), SORTED))
    still_open = stretches.join(_by_document(shorter.where("not repeat")), "doc_id").select("doc_id", "start", "text", "runs")
    windows = _compared(still_open.mapInArrow(_last_digits(tokens, length), SORTED))
    repeats = runs.unionAll(shorter).unionAll(windows).where("repeat")
    schema = "doc_id long, n_tokens long, n_removed long, n_spans long, kept binary"
    return packed.join(_by_document(repeats), "doc_id", "left").select("doc_id", "packed", "runs").mapInArrow(_remove(tokens, length, joiner), schema)
