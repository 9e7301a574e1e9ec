import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from gwaspark.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts(n: int) -> list[str | None]:
    random = np.random.default_rng(1)
    words = ["The", "näive", "ÉTÉ", "x1", "don't", "a", "日本", "42", "b\x00c"]
    made = [" ".join(random.choice(words, random.integers(0, 60))) for _ in range(n)]
    return [None, "", "...", *made]


def brute_force(documents, target, percent, least, longest, buckets):
    def features(text):
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in documents]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + buckets) / ((s[b] + 1) * (all_t + buckets))))
    rows = []
    for doc_id, n_words, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(f), weight, score, None, n_words >= least])
    enough = sorted((r for r in rows if r[-1]), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(enough[: percent * len(enough) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_brute_force(spark, longest):
    documents, target = list(enumerate(texts(300))), ["the naive x1", None, "日本 42 42"]
    table = spark.createDataFrame([(i, t, "x") for i, t in documents], "doc_id long, text string, weight string").repartition(7)
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(table, goal, percent=30, longest=longest, buckets=50)
    assert sorted(map(tuple, found.collect())) == brute_force(documents, target, 30, 20, longest, 50)


def test_null_ids_repeats_and_empty_tables(spark):
    rows = [(None, "a " * 30)] * 3 + [(1, "b " * 30)] * 2
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(table, table.limit(0), percent=60).collect()
    assert len(found) == 5 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]
    assert resampling.resample(table.limit(0), table).count() == 0
