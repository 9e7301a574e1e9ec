import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gwaspark.llm import bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts: odd spacing, marks, scripts, unassigned characters and very long pieces.
TEXTS = [
    "Hello world, it's 42 o'clock.",
    "",
    None,
    "  leading\n\n\tand trailing  \x85\x1c ",
    "end<|endoftext|> of <|endoftext|><|endoftext|>text",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 50,
    "été naïve ß Ünder 中文字符 \U0001f600\U0001f468‍\U0001f469 ก็ ١٢٣",
    "՘ \U0001e5f6 a\U0001c89bᲉb",
    "zxqj" * 3000 + "!!!!!????!!!! ###$$$",
    "The the THE tHe " * 1000,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_text_equal_the_library(spark, library):
    rows = [(i, t, i) for i, t in enumerate([*TEXTS, TEXTS[0]])]
    table = spark.createDataFrame(rows, "doc_id long, text string, IDS long")
    for row in bpe.decode(bpe.encode(table, PATH), PATH).collect():
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)


def test_broken_characters_are_replaced(library):
    vocabulary = bpe.Vocabulary(bpe.read_vocabulary(PATH))
    ids = library.encode("\U0001f600 x").ids[:-1]
    half = [ids[0], 10**6, ids[0]]
    got = vocabulary.decode(pa.array([np.array(half, "<u4").tobytes(), None], pa.binary())).to_pylist()
    assert got == [library.decode([ids[0], ids[0]]), ""]


def test_empty_table(spark):
    assert bpe.encode(spark.createDataFrame([], "text string"), PATH).count() == 0


def test_long_words_equal_the_library(library):
    vocabulary, draw = bpe.Vocabulary(bpe.read_vocabulary(PATH)), random.Random(4)
    words = ["".join(draw.choices(letters, k=size)) for letters in ("aab", "etaoinshr", "éa中") for size in (100, 600, 20_000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in vocabulary.encode_pieces(words)]
    assert found == [library.encode(w, add_special_tokens=False).ids for w in words]
