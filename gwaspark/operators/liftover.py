"""Move association rows to genome build 37 by the known places around them.

An anchor is a position whose build-37 place the variant lookup knows without
contradiction. A position between two anchors that moved by the same distance on
the same chromosome moved with them; otherwise its place is uncertain.

The nearest anchors are found by ordered windows over genome bins. The last
anchor before a bin and the first one after it come from a small table of bins,
so no chromosome is gathered in one task. Only distinct positions take part.
Both directions carry the last anchor seen along, once upwards and once
downwards, so that the work grows with the positions of a bin, not their square.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.session import broadcast_if_small, materialize

BIN_BASES = 100_000
MOST_BINS = 1_000_000


def anchors(variant_index: DataFrame) -> DataFrame:
    """``chrom, pos, anchor``: positions with one build-37 place, which is a chromosome and a shift."""
    place = F.struct("position", "chr_id_b37", (F.col("position_b37") - F.col("position")).alias("shift"))
    known = variant_index.where("chr_id_b37 is not null and position_b37 is not null")
    both = known.groupBy(F.col("chr_id").alias("chrom"), F.col("position").alias("pos")).agg(F.min(place).alias("anchor"), F.max(place).alias("_last"))
    return both.where(F.col("anchor") == F.col("_last")).drop("_last")


def lifted_positions(positions: DataFrame, known: DataFrame) -> DataFrame:
    """``chrom, pos, chrom_b37, shift, method`` of the positions that can be lifted."""
    nothing = F.lit(None).cast(known.schema["anchor"].dataType).alias("anchor")
    events = known.withColumn("wanted", F.lit(False)).unionByName(positions.select("chrom", "pos", nothing, F.lit(True).alias("wanted")))
    events = events.groupBy("chrom", "pos").agg(F.max("anchor").alias("anchor"), F.bool_or("wanted").alias("wanted"))
    events = materialize(events.withColumn("bin", F.floor(F.col("pos") / BIN_BASES)), "genome-positions")
    bins = events.groupBy("chrom", "bin").agg(F.min("anchor").alias("first"), F.max("anchor").alias("last"))
    bin_up, bin_down = (Window.partitionBy("chrom").orderBy(o) for o in (F.asc("bin"), F.desc("bin")))
    pos_up, pos_down = (Window.partitionBy("chrom", "bin").orderBy(o) for o in (F.asc("pos"), F.desc("pos")))
    start = Window.unboundedPreceding
    outer = bins.select(
        "chrom", "bin",
        F.last("last", ignorenulls=True).over(bin_up.rowsBetween(start, -1)).alias("before"),
        F.last("first", ignorenulls=True).over(bin_down.rowsBetween(start, -1)).alias("after"),
    )
    inner = events.select(
        "*",
        F.last("anchor", ignorenulls=True).over(pos_up.rowsBetween(start, 0)).alias("_below"),
        F.last("anchor", ignorenulls=True).over(pos_down.rowsBetween(start, 0)).alias("_above"),
    )
    found = inner.where("wanted").join(broadcast_if_small(outer, "genome-bins", MOST_BINS), ["chrom", "bin"])
    found = found.select("chrom", "pos", "anchor", F.coalesce("_below", "before").alias("below"), F.coalesce("_above", "after").alias("above"))
    agree = (F.col("below.chr_id_b37") == F.col("above.chr_id_b37")) & (F.col("below.shift") == F.col("above.shift"))
    method = F.when(F.col("anchor").isNotNull(), "exact").otherwise("between")
    return found.where(agree).select("chrom", "pos", F.col("below.chr_id_b37").alias("chrom_b37"), F.col("below.shift").alias("shift"), method.alias("method"))


def lift_to_build37(gwas: DataFrame, variant_index: DataFrame) -> DataFrame:
    """Every association row with ``chrom_b37, pos_b37`` (null if uncertain) and ``method``: exact, between or none."""
    lifted = lifted_positions(gwas.select("chrom", "pos"), anchors(variant_index))
    joined = gwas.join(lifted, ["chrom", "pos"], "left")
    return joined.select(*gwas.columns, "chrom_b37", (F.col("pos") + F.col("shift")).alias("pos_b37"), F.coalesce("method", F.lit("none")).alias("method"))
