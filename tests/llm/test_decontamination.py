import random

import numpy as np
import pyarrow as pa

from gwaspark.llm import decontamination as d


def sentence(draw, n):
    words = ["the", "of", "and"] * 5 + [f"w{draw.randrange(3000)}" for _ in range(20)]
    return " ".join(draw.choices(words, k=n)).capitalize() + "."


def test_planted_items_are_found_and_clean_texts_are_not(spark):
    draw = random.Random(2)
    items = [(i, f"{sentence(draw, draw.randint(8, 50))} {sentence(draw, 6)}") for i in range(120)]
    items += [(500, None), (501, ""), (502, "the"), (503, items[3][1])]
    docs, planted = [(0, None), (1, "")], set()
    for i in range(2, 150):
        text = " ".join(sentence(draw, 20) for _ in range(draw.randint(1, 12)))
        if i % 3 == 0:
            item = draw.randrange(120)
            text = f"{text} {items[item][1].upper() if i % 2 else items[item][1]} {text}"
            planted |= {(i, item)} | ({(i, 503)} if item == 3 else set())
        docs.append((i, text))
    # The item of one word is in every text that has this word.
    planted |= {(i, 502) for i, text in docs if text and "the" in text.lower().replace(".", " ").split()}
    found = d.find_leaks(
        spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == planted
    empty = spark.createDataFrame([], "item_id long, text string")
    assert d.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), empty).count() == 0


def test_search_finds_all_items_above_the_threshold():
    draw = random.Random(4)
    items = [(i, " ".join(f"w{draw.randrange(60)}" for _ in range(draw.randint(5, 30)))) for i in range(200)]
    index = d.ItemIndex(items)
    dense = np.zeros((len(index.vocabulary), len(items)))
    dense[np.repeat(np.arange(len(index.vocabulary)), np.diff(index.start)), index.item] = index.weight
    for _ in range(30):
        terms, first = d._terms(pa.array([" ".join(f"w{draw.randrange(80)}" for _ in range(40))]))
        number = index.lookup(terms)
        known = np.unique(number[number < len(index.vocabulary)])
        scores = dense[known].sum(axis=0)
        assert sorted(i for i, _ in index.search(known, 0.6)) == np.flatnonzero(scores >= 0.6).tolist()
        hopeful = index.hopeful(number, np.array([0]), first[1:], 0.6)
        assert len(hopeful) == 1 or scores.max() < 0.6


def test_short_items_need_their_whole_word_sequence(spark):
    """Made-up questions of one to four words, one of them without an id."""
    items = [(1, "Quark?"), (2, "who wrote it"), (None, "Who wrote it?"), (4, "one two three four"), (5, "?!"), (6, "five words are long enough")]
    docs = [(0, "it wrote who"), (1, "x. Who wrote, it; quark"), (2, "one two three"), (3, "four one two three four"), (4, "who wrote"), (5, "it"), (None, "quark")]
    found = d.find_leaks(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 1), (1, 2), (1, None), (3, 4), (None, 1)}


def test_shards_change_no_score(spark):
    draw = random.Random(6)
    items = [(i, f"{sentence(draw, draw.randint(1, 40))} {sentence(draw, 5)}") for i in range(60)]
    # Texts hold an item partly, so that scores lie around the threshold.
    docs = [(i, f"{sentence(draw, 9)} {' '.join(items[i % 60][1].split()[: draw.randint(3, 40)])}") for i in range(200)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    one, many = ({(r.doc_id, r.item_id): round(r.score, 9) for r in d.find_leaks(*tables, shard_items=n).collect()} for n in (1000, 7))
    assert one == many and len(one) > 50 and min(one.values()) < 0.7
