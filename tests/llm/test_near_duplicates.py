import random

from gwaspark.llm import near_duplicates as module
from gwaspark.llm.near_duplicates import near_duplicates


def brute_force(texts, size, percent):
    """Component of each id by comparing all pairs."""
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and component[a] > component[b]:
                    component[a], changed = component[b], True
    return {i: (len(s), component[i]) for i, s in sets.items()}


def test_groups_equal_brute_force(spark):
    draw = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "  \n", "one", "One", "one two", "ONE TWO"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([8, 60, 150]))
        for edits in (0, 0, 1, 1, 2, 4):
            copy = list(base)
            for _ in range(edits):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, digest int")
    for size, percent in ((3, 85), (5, 80)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(table, size, percent).collect()}
        assert found == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_crowded_regions_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWD", 5)
    shared, mates, sets = list(range(70)), [], []
    for node in range(60):  # two successive nodes have 88 of 110 shingles in common, others 70
        pair = [1000 * (node // 2 + 1) + i for i in range(18)]
        own = [10**6 * (node + 1) + i for i in range(11)]
        key = bytes(16) + node.to_bytes(4, "big") * 4  # all nodes part after the region's prefix
        mates.append((7, 0, key, node, node))
        sets.append((node, sorted(shared + pair + own)))
    links = module._group_links(
        spark.createDataFrame(mates, "region long, tree int, key binary, node long, component long"),
        spark.createDataFrame(sets, "node long, shingles array<long>"),
        80,
    ).collect()
    assert {(min(r), max(r)) for r in links} == {(node, node + 1) for node in range(0, 60, 2)}


def test_two_large_groups_in_a_region_are_not_compared_with_each_other(spark, monkeypatch):
    monkeypatch.setattr(module, "CROWD", 1000)
    sets, mates = [], []
    for node in range(200):  # two groups of 100 nodes that have 20 of 100 shingles in common
        sets.append((node, [*range(20), *range(1000 * (node % 2 + 1), 1000 * (node % 2 + 1) + 80)]))
        mates.append((7, node, node % 2, 5))
    mates = spark.createDataFrame(mates, "region long, node long, component long, block long")
    asked = module._asking(mates, spark.createDataFrame(sets, "node long, shingles array<long>"), 80)
    assert asked.count() == 0
