"""Near-duplicate groups by an LSH forest, with every link confirmed on full shingle sets.

1. Texts with the same shingle set are one node, named by their smallest id.
2. Each node gets a MinHash signature, cut into several keys. A tree is the order of all
   nodes by one key; nodes that share a long prefix of it form a region.
3. Neighbours in the order are compared, first in some trees, then in all trees where
   neighbours are in different groups. Their links already join most of each group.
4. What may still be linked are nodes of one region that are in different groups. Each
   node outside its region's main group is compared with the region's other nodes.
   In regions where that takes very many comparisons, only nodes that share one of their rarest shingles
   are compared: linked sets always do (prefix filter), so no link is lost.

A pair at the threshold shares a region of depth 4 in at least one of 16 trees with
probability 0.99999. Nodes are dealt over blocks of bounded size, so no task holds a whole
region, and comparisons return one link per node and group, never all pairs.

Edge cases: a text that is null or has no words is a group of its own with an empty set.
A text with fewer words than a shingle has its whole sequence as one shingle. Rows that
repeat an id count as one document. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.llm.batches import add_columns, text_buffers
from gwaspark.llm.components import connected_components
from gwaspark.llm.tokens import shingle_sets
from gwaspark.session import broadcast_if_small, materialize

TREES, KEY, DEPTH = 16, 8, 4
NEIGHBOUR_TREES = 4
BLOCK = 1024
REQUESTS = 2000
#: Regions that take more comparisons are told apart by rare shingles.
CROWD = 25_000_000
#: Shingles are counted in so many buckets, to tell rare ones from frequent ones.
BUCKETS = 1 << 20
#: Up to so many ids, texts are filtered by a broadcast, beyond it by a shuffle join.
BROADCAST_IDS = 1_000_000
#: Signatures that agree less than the threshold minus this, 4.4 deviations, aren't confirmed.
MARGIN = 0.14


def _signer(words: int):
    """Set size, digest of the set and MinHash signature (big-endian, so that bytes sort as numbers)."""
    draw = np.random.default_rng(11)
    scale = draw.integers(0, 2**63, (TREES * KEY, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shift = draw.integers(0, 2**63, (TREES * KEY, 1), dtype=np.uint64)

    def sign(texts: pa.Array) -> list[pa.Array]:
        sizes, digests, signatures = [], [], []
        for shingles in shingle_sets(*text_buffers(texts), words):
            sizes.append(len(shingles))
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
            lowest = np.full(TREES * KEY, 2**32 - 1, np.uint64)
            for start in range(0, len(shingles), 1024):
                hashed = (shingles[start : start + 1024] * scale + shift) >> np.uint64(32)
                lowest = np.minimum(lowest, hashed.min(axis=1))
            signatures.append(lowest.astype(">u4").tobytes())
        return [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())]

    return sign


def _set_lister(words: int):
    """The full shingle sets, as hashes."""

    def sets(texts: pa.Array) -> list[pa.Array]:
        found = shingle_sets(*text_buffers(texts), words)
        ends = np.cumsum([0, *map(len, found)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(found).view(np.int64))]

    return sets


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of successive rows of one region; the first and last row of a partition with b null."""
    last, names = None, ["region", "key", "a", "group_a", "b", "group_b"]
    none = [pa.nulls(1, pa.int64())] * 2
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is None:
            yield pa.RecordBatch.from_arrays([*batch.slice(0, 1).columns, *none], names=names)
            table = batch
        else:
            table = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        region = table.column("region").to_numpy()
        group = table.column("component").to_numpy()
        same = pa.array((region[1:] == region[:-1]) & (group[1:] != group[:-1]))
        pairs = [c.slice(0, len(region) - 1) for c in table.columns] + [table.column(c).slice(1) for c in ("node", "component")]
        yield pa.RecordBatch.from_arrays(pairs, names=names).filter(same)
        last = table.slice(len(region) - 1)
    if last is not None:
        yield pa.RecordBatch.from_arrays([*last.columns, *none], names=names)


def _ordered_pairs(mates: DataFrame) -> DataFrame:
    """Neighbours ``a`` < ``b`` in the sorted order of each tree that are in different groups."""
    rows = mates.select("region", "key", "node", "component").repartitionByRange("region", "key", "node")
    schema = "region long, key binary, a long, group_a long, b long, group_b long"
    found = materialize(rows.sortWithinPartitions("region", "key", "node").mapInArrow(_neighbours, schema), "neighbours")
    # Where a region goes on in the next partition, its neighbours are the partitions' outer rows.
    edge = Window.partitionBy("region").orderBy("key", "a")
    outer = found.where("b is null").distinct()
    outer = outer.withColumns({"b": F.lead("a").over(edge), "group_b": F.lead("group_a").over(edge)})
    pairs = found.unionAll(outer).where("b is not null and group_a <> group_b")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _plausible(percent: int):
    """Pairs whose signatures agree about as often as those of linked sets."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (text_buffers(batch.column(c))[0].reshape(-1, TREES * KEY, 4) for c in ("left", "right"))
            agree = (left == right).all(axis=2).mean(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(agree >= percent / 100 - MARGIN))

    return compare


def _confirmed(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets ``left`` and ``right`` are linked."""
    both = F.size(F.array_intersect("left", "right"))
    return pairs.where(both * (100 + percent) >= (F.size("left") + F.size("right")) * percent).select("a", "b")


def _confirm_block(percent: int):
    """Links between the asking nodes and a block of members: one per node and group."""

    def confirm(asking: pa.Table, members: pa.Table) -> pa.Table:
        links: list[tuple[int, int]] = []
        if len(members):
            sets = members["shingles"].combine_chunks()
            sizes, every = pc.list_value_length(sets).to_numpy(), sets.flatten().to_numpy()
            group = members["component"].to_numpy()
            owner = np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(every, kind="stable")
            owner, every = owner[order], every[order]
            for own, shingles in zip(asking["component"].to_pylist(), asking["shingles"], strict=True):
                x = shingles.values.to_numpy()
                low, high = np.searchsorted(every, x, "left"), np.searchsorted(every, x, "right")
                count = high - low
                at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(owner[at], minlength=len(sets))
                linked = (100 + percent) * common >= percent * (len(x) + sizes)
                links += [(own, int(g)) for g in np.unique(group[linked]) if g != own]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return confirm


def _regions(trees: DataFrame, depth: int) -> DataFrame:
    """Rows of the trees with the region of that depth, without rows that are alone in theirs."""
    rows = trees.withColumn("region", F.xxhash64("tree", F.substring("key", 1, 4 * depth)))
    shared = rows.groupBy("region").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return rows.join(shared.select("region"), "region")


def _main_groups(mates: DataFrame) -> DataFrame:
    """Regions with several groups: the largest one, and the comparisons of all other nodes with the region's."""
    sizes = mates.groupBy("region", "component").agg(F.count("*").alias("n"))
    regions = sizes.groupBy("region").agg(
        F.sum("n").cast("double").alias("nodes"), F.max(F.struct("n", "component")).alias("largest")
    )
    outside = F.col("nodes") - F.col("largest.n")
    regions = regions.select("region", F.col("largest.component").alias("main"), (outside * F.col("nodes")).alias("comparisons"))
    return materialize(regions.where("comparisons > 0"), "regions")


def _requests(mates: DataFrame, regions: DataFrame) -> DataFrame:
    """Each node outside its region's main group, with every block of the region."""
    outside = mates.join(regions, "region").where("component <> main")
    blocks = mates.select("region", F.col("block").alias("asked")).distinct()
    return outside.join(blocks, "region").select("node", "component", F.col("asked").alias("block")).distinct()


def _rarest(sent, percent: int):
    """One row per node and shingle of its prefix, the shingle as ``region``.

    Linked sets have at least ``percent`` of either set in common, so in any order of all
    shingles the first common one stands among the first ``100 - percent`` percent, plus one, of both.
    """

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        for batch in batches:
            for row in range(batch.num_rows):
                shingles = batch.column("shingles")[row].values.to_numpy()
                order = np.lexsort((shingles, counts[shingles & (BUCKETS - 1)]))
                chosen = shingles[order[: len(shingles) + 1 - -(-len(shingles) * percent // 100)]]
                same = [pa.array(np.full(len(chosen), batch.column(c)[row].as_py())) for c in ("node", "component", "block")]
                yield pa.RecordBatch.from_arrays([pa.array(chosen), *same], names=["region", "node", "component", "block"])

    return choose


def _by_rare_shingles(mates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The nodes of ``mates`` in new regions, one per shingle, that any two linked nodes share."""
    members = materialize(mates.select("node", "component", "block").distinct().join(sets, "node"), "crowded")
    bucket = F.col("shingle").bitwiseAND(F.lit(BUCKETS - 1))
    counted = members.select(F.explode("shingles").alias("shingle")).groupBy(bucket.alias("bucket")).count().toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[counted["bucket"].to_numpy()] = counted["count"].to_numpy()
    sent = mates.sparkSession.sparkContext.broadcast(counts)
    schema = "region long, node long, component long, block long"
    return materialize(members.mapInArrow(_rarest(sent, percent), schema), "rare-shingles")


def _asking(mates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Which node has still to be compared with which block: ``node``, ``component``, ``block``."""
    regions = _main_groups(mates)
    asked = _requests(mates, regions.where(F.col("comparisons") <= CROWD))
    crowded = regions.where(F.col("comparisons") > CROWD).select("region")
    if not crowded.isEmpty():
        rare = _by_rare_shingles(mates.join(crowded, "region"), sets, percent)
        asked = asked.unionAll(_requests(rare, _main_groups(rare))).distinct()
    return materialize(asked, "asking")


def _with_blocks(mates: DataFrame) -> DataFrame:
    """Adds ``block``: nodes that share regions mostly share blocks, of about BLOCK nodes at most."""
    home = materialize(mates.groupBy("node").agg(F.min("region").alias("home")), "homes")
    parts = home.groupBy("home").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    shared = max(1, home.count() // BLOCK)
    block = F.when(F.col("parts") > 1, F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("parts")))).otherwise(
        F.pmod("home", F.lit(shared))
    )
    return mates.join(home.join(parts, "home").select("node", block.alias("block")), "node")


def _group_links(mates: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Confirmed links between groups that share a region: ``a``, ``b``."""
    mates = materialize(_with_blocks(mates), "blocks")
    asking = _asking(mates, sets, percent)
    turns = asking.groupBy("block").agg(F.ceil(F.count("*") / REQUESTS).cast("int").alias("turns"))
    turns = materialize(turns, "turns")
    asking = asking.join(turns, "block").withColumn("turn", F.pmod(F.xxhash64("node"), F.col("turns")).cast("int"))
    held = (
        mates.select("node", "component", "block")
        .distinct()
        .join(turns, "block")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1)))
    )
    columns = ["block", "turn", "node", "component", "shingles"]
    held = held.join(sets, "node").select([F.col(c).alias(c) for c in columns])  # fresh columns: both sides hold the sets
    return (
        asking.join(sets, "node")
        .select(columns)
        .groupBy("block", "turn")
        .cogroup(held.groupBy("block", "turn"))
        .applyInArrow(_confirm_block(percent), "a long, b long")
    )


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups (``node``, ``component``) after joining those with links between nodes ``a`` and ``b``."""
    group = lambda name: groups.select(F.col("node").alias(name), F.col("component").alias(f"group_{name}"))
    edges = links.join(group("a"), "a").join(group("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    joined = connected_components(edges).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    merged = groups.join(joined, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
    return materialize(merged, "groups")


def near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", column: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable) and ``kept``, per row.

    Documents are linked if 100 * intersection >= ``percent`` * union of their sets of
    ``words``-word shingles.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(column).alias("text"))
    signed = add_columns(texts, "text", "n_shingles long, digest binary, signature binary", lambda: _signer(words))
    signed = materialize(signed.drop("text"), "signatures")
    nodes = materialize(
        signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("node")), "nodes"
    )
    first = signed.join(nodes, "digest").where("doc_id = node").select("node", "signature").dropDuplicates(["node"])
    first = materialize(first, "first")
    trees = first.select("node", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "signature")
    key = F.expr(f"substring(signature, tree * {4 * KEY} + 1, {4 * KEY})")
    mates = materialize(_regions(trees.select("node", "tree", key.alias("key")), DEPTH), "regions")

    involved = broadcast_if_small(mates.select(F.col("node").alias("doc_id")).distinct(), "involved", BROADCAST_IDS)
    sets = add_columns(texts.join(involved, "doc_id"), "text", "shingles array<long>", lambda: _set_lister(words))
    sets = materialize(sets.select(F.col("doc_id").alias("node"), "shingles").dropDuplicates(["node"]), "shingles")

    side = lambda table, value, name, node: table.select(F.col("node").alias(node), F.col(value).alias(name))
    mates = mates.withColumn("component", F.col("node"))
    groups = first.select("node", F.col("node").alias("component"))
    for trees in (NEIGHBOUR_TREES, TREES):
        pairs = _ordered_pairs(mates.where(F.col("tree") < trees))
        pairs = pairs.join(side(first, "signature", "left", "a"), "a").join(side(first, "signature", "right", "b"), "b")
        pairs = materialize(pairs.mapInArrow(_plausible(percent), "a long, b long"), "pairs")
        pairs = pairs.join(side(sets, "shingles", "left", "a"), "a").join(side(sets, "shingles", "right", "b"), "b")
        groups = _merged(groups, _confirmed(pairs, percent))
        mates = materialize(mates.drop("component").join(groups, "node"), "grouped")
    groups = _merged(groups, _group_links(mates, sets, percent))
    found = nodes.join(groups, "node").select("digest", F.col("component").alias("component_id"))
    return (
        signed.join(materialize(found, "groups"), "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
