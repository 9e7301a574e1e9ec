import random
from collections import Counter

import pyarrow as pa
import pytest

from gwaspark.llm import repeats


def brute_force(texts, length, split, joiner):
    seen, out = set(), {}
    for i, text in texts:
        tokens = split((text or "").encode())
        gone = [False] * len(tokens)
        for at in range(len(tokens) - length + 1):
            window = tuple(tokens[at : at + length])
            if window in seen:
                gone[at : at + length] = [True] * length
            seen.add(window)
        out[i] = (len(tokens), sum(gone), joiner.join(t for t, g in zip(tokens, gone, strict=True) if not g))
    return out


@pytest.mark.parametrize(
    ("tokens", "length", "split", "joiner"),
    [
        (repeats.byte_tokens, 30, lambda b: [bytes([x]) for x in b], b""),
        (repeats.word_tokens, 6, bytes.split, b" "),
        (repeats.word_tokens, 1, bytes.split, b" "),
    ],
)
def test_equals_brute_force(spark, tokens, length, split, joiner):
    draw = random.Random(3)
    word = lambda: draw.choice(["the", "of", "and", "é"]) if draw.random() < 0.3 else f"w{draw.randrange(10**6)}"
    common = [" ".join(word() for _ in range(n)) for n in (5, 9, 14, 40)]
    texts = [None, "", "short", "ab " * 200, "ab " * 50, "x", "é" * 100]
    for _ in range(80):
        parts = [" ".join(word() for _ in range(draw.randrange(12)))]
        for _ in range(draw.randrange(4)):
            parts += [draw.choice(common), word()]
        texts.append(" ".join(parts))
    texts += texts[10:20]
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, runs int").repartition(5)
    found = repeats.remove_repeats(table, tokens, length, joiner).collect()
    assert {r.doc_id: (r.n_tokens, r.n_removed, bytes(r.kept)) for r in found} == brute_force(rows, length, split, joiner)


def test_a_short_common_line_is_no_hot_group(spark):
    draw = random.Random(8)
    word = lambda n: " ".join(f"w{draw.randrange(10**6)}" for _ in range(n))
    line, blocks = word(4), [word(9) for _ in range(5)]
    texts = [f"{word(4)} {line} {draw.choice(blocks) if i % 3 else word(9)}" for i in range(400)]
    rows = list(enumerate(texts))
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": t} for i, t in rows])
    met = Counter()
    for records in repeats._first_digits(repeats.word_tokens, 6)(iter([batch])):
        met.update(r["digit"] for r in records.to_pylist() if not r.get("differs"))
    assert max(met.values()) < 20
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = repeats.remove_repeats(table, repeats.word_tokens, 6, b" ").collect()
    assert {r.doc_id: (r.n_tokens, r.n_removed, bytes(r.kept)) for r in found} == brute_force(rows, 6, bytes.split, b" ")


def test_repeated_ids_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(50)))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    found = repeats.remove_repeats(table, repeats.word_tokens, 20, b" ").collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 50)]
    assert repeats.remove_repeats(table.limit(0), repeats.word_tokens, 20, b" ").count() == 0
