import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gwaspark.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [
    None, "", " ", "Don't SHE'LL  it's!'s '", "a\x1cb \x1d", "x̸ ≮ é ́e", "日本語 42nd ½ ²", "<|endoftext|>a <|ENDOFTEXT|> b<|startoftext|>",
    "ΟΔΟΣ İstanbul ǅ", "a b c\u0085d", "🎉!–«a» \x00\x7f", "word" * 5000, "one two " * 3000,
]


@settings(deadline=None, max_examples=300)
@given(st.text(st.sampled_from("aBé'sT <|>endoftx.1ǅ́ \x1c\t\n—"), max_size=40))
def test_ids_equal_the_tokenizers_library(text):
    encoder = packing.shared_encoder(open(VOCABULARY, encoding="utf-8").read())
    assert encoder(pa.array([text]))[0].tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=200)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50)))
def test_plans_use_every_piece_once(counts):
    used = Counter()
    for times, lengths in packing.plan(counts, 64):
        assert sum(lengths) <= 64 and times > 0
        used.update({n: times * k for n, k in Counter(lengths).items()})
    assert used == counts


@pytest.mark.parametrize("lengths", [range(1, 2049), [1500] * 90 + [400] * 90 + [148] * 90, [3] * 5000, np.random.default_rng(0).integers(1, 2049, 3000) // 3 + 1])
def test_plans_come_close_to_the_least_number(lengths):
    counts = Counter(map(int, lengths))
    made = sum(times for times, _ in packing.plan(counts, 2048))
    assert made <= -(-sum(lengths) // 2048) * 1.002 + 1


def test_sequences_hold_every_document(spark):
    rows = [(i, text, 1) for i, text in enumerate(ODD)] + [(None, "null id", 1), (0, "same id", 2)]
    table = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    packed = packing.pack(packing.pieces(table, VOCABULARY, 64), 64).cache()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    expected = Counter((i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (0,)) for i, text, _ in rows if i != 0)
    ids = lambda data: np.frombuffer(data, "<u4").tolist()
    documents, places = defaultdict(list), defaultdict(list)
    for r in sorted(packed.collect(), key=lambda r: r.piece):
        assert len(ids(r.ids)) == r.length <= 64 and r.start == 64 * r.piece
        documents[r.doc_id] += ids(r.ids)
        places[r.sequence_id].append((r.offset, r.length, r.ids))
    documents.pop(0)
    assert Counter((i, tuple(tokens)) for i, tokens in documents.items()) == expected
    joined = {r.sequence_id: bytes(r.ids) for r in packing.sequences(packed).collect()}
    for sequence, parts in places.items():
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(p[1] for p in parts[:-1])]).tolist()
        assert joined[sequence] == b"".join(p[2] for p in parts)


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.pieces(table, VOCABULARY)).count() == 0
