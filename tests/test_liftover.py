"""Lifted positions against a search through all anchors."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from gwaspark.operators.liftover import anchors, lift_to_build37, lifted_positions


def expected_places(lookup: list[tuple], positions: set[tuple]) -> dict[tuple, tuple]:
    places = defaultdict(set)
    for chrom, pos, chrom_b37, pos_b37 in lookup:
        if chrom_b37 is not None and pos_b37 is not None:
            places[chrom, pos].add((chrom_b37, pos_b37 - pos))
    known = defaultdict(list)
    for (chrom, pos), found in places.items():
        if len(found) == 1:
            known[chrom].append((pos, *found))
    out = {}
    for chrom, pos in positions:
        below = max((a for a in known[chrom] if a[0] <= pos), default=None)
        above = min((a for a in known[chrom] if a[0] >= pos), default=None)
        if below and above and below[1] == above[1]:
            out[chrom, pos] = (below[1][0], pos + below[1][1], "exact" if below[0] == pos else "between")
        else:
            out[chrom, pos] = (None, None, "none")
    return out


def test_lifting_equals_a_full_search(spark):
    """Made-up positions over several genome bins, some of them empty, with anchors that contradict each other."""
    random = np.random.default_rng(8)
    near = lambda: int(random.choice([0, 1, 2, 7, 9])) * 1_000_000 + int(random.integers(0, 12)) * 90_000
    lookup = []
    for _ in range(120):
        pos, place = near(), str(random.choice(["1", "1", "1", "2"]))
        lookup.append((str(random.integers(1, 4)), pos, None if random.random() < 0.1 else place, None if random.random() < 0.1 else pos + int(random.choice([5, 5, 5, 8]))))
    rows = [(str(random.integers(1, 5)), near(), i) for i in range(400)] * 2
    index = spark.createDataFrame(lookup, "chr_id string, position long, chr_id_b37 string, position_b37 long")
    got = lift_to_build37(spark.createDataFrame(rows, "chrom string, pos long, id int"), index).collect()
    places = expected_places(lookup, {r[:2] for r in rows})
    assert sorted(r.id for r in got) == sorted(r[2] for r in rows)
    assert all((r.chrom_b37, r.pos_b37, r.method) == places[r.chrom, r.pos] for r in got)
    assert {r.method for r in got} == {"exact", "between", "none"}


def test_no_position_looks_through_the_rest_of_its_bin(spark):
    """A frame up to the end of a bin is read again for each of its rows: the square of the bin's positions."""
    index = spark.createDataFrame([("1", 5, "1", 6)], "chr_id string, position long, chr_id_b37 string, position_b37 long")
    lifted = lifted_positions(spark.createDataFrame([("1", 5)], "chrom string, pos long"), anchors(index))
    plan = lifted._jdf.queryExecution().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
