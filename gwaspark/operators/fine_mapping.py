"""Which variants of a significant locus may be the causal one, and which loci two studies share.

A variant's factor compares an effect drawn from a normal prior with no effect (Wakefield's
approximate Bayes factor). Strong associations have factors beyond the range of a double, so
they are kept as logarithms and scaled by the largest of their group before they are added.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.functions.keys import variant_key
from gwaspark.operators.loci import DISTANCE, significant_loci
from gwaspark.operators.lookup import sized_for_broadcast
from gwaspark.operators.munge import PREFERENCE

PRIOR_SD = 0.15
LOCUS = ["study_id", "chrom", "lead_pos"]
#: The association columns behind the names of the munging's preference order.
COLUMNS = {"N": "n_total", "A1": "ref", "A2": "alt", "EAF": "eaf", "SE": "se", "N_CASES": "n_cases", "B": "beta", "P": "pval"}


def near(pos: str, distance: int) -> Column:
    """The stretches of ``distance`` bases that a position within ``distance`` of ``pos`` can lie in."""
    stretch = F.floor(F.col(pos) / distance)
    return F.explode(F.array(stretch - 1, stretch, stretch + 1))


def candidates(gwas: DataFrame, prior_sd: float = PRIOR_SD, distance: int = DISTANCE) -> DataFrame:
    """``log_factor`` of every variant near a locus's lead, once for each locus and variant.

    Of rows that repeat a variant the first in the munging's preference order counts.
    """
    leads = significant_loci(gwas, distance=distance).select("study_id", "chrom", F.col("pos").alias("lead_pos"))
    leads = sized_for_broadcast(leads.withColumn("stretch", near("lead_pos", distance)))
    infinite = F.lit(float("inf"))  # NaN is larger still
    usable = (F.abs("beta") < infinite) & (F.col("se") > 0) & (F.col("se") < infinite)
    rows = gwas.where(usable).withColumns({"snpid": variant_key("chrom", "pos", "ref", "alt"), "stretch": F.floor(F.col("pos") / distance)})
    rows = rows.where("snpid is not null").join(leads, ["study_id", "chrom", "stretch"]).where(F.abs(F.col("pos") - F.col("lead_pos")) <= distance)
    order = []
    for name, descending in PREFERENCE:
        value = F.col(COLUMNS[name])
        order += [value.isNull().alias(f"no_{name}"), (-value if descending else value).alias(name)]
    best = rows.groupBy(*LOCUS, "snpid", "pos").agg(F.min(F.struct(*order)).alias("best"))
    v, w = F.col("best.SE") * F.col("best.SE"), prior_sd**2
    z = F.col("best.B") / F.col("best.SE")
    log_factor = F.log("best.SE") - F.log(v + w) / 2 + z * z * w / (2 * (v + w))
    return best.select(*LOCUS, "snpid", "pos", log_factor.alias("log_factor"))


def credible_sets(candidate_rows: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Per locus the fewest variants that hold the causal one with probability ``coverage``, likeliest first."""
    locus = Window.partitionBy(LOCUS)
    ranking = locus.orderBy(F.desc("posterior"), "pos", "snpid")
    scaled = candidate_rows.withColumn("factor", F.exp(F.col("log_factor") - F.max("log_factor").over(locus)))
    ranked = scaled.withColumn("posterior", F.col("factor") / F.sum("factor").over(locus)).withColumns(
        {
            "rank": F.row_number().over(ranking),
            "before": F.coalesce(F.sum("posterior").over(ranking.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        }
    )
    return ranked.where(F.col("before") < coverage).select("study_id", "chrom", "lead_pos", "snpid", "pos", "posterior", "rank")


def shared_causal_loci(
    candidate_rows: DataFrame, prior_1: float = 1e-4, prior_2: float = 1e-4, prior_both: float = 1e-5, distance: int = DISTANCE
) -> DataFrame:
    """For neighbouring loci of two studies, the probability that one variant causes both (colocalisation).

    ``candidate_rows`` meet on their variant, so only variants that both loci hold are paired.
    """
    side = lambda i: candidate_rows.select(
        "chrom", "snpid", F.col("study_id").alias(f"study_{i}"), F.col("lead_pos").alias(f"lead_pos_{i}"), F.col("log_factor").alias(f"f{i}")
    )
    close = (F.col("study_1") < F.col("study_2")) & (F.abs(F.col("lead_pos_1") - F.col("lead_pos_2")) <= distance)
    both = side(1).join(side(2), ["chrom", "snpid"]).where(close).withColumn("f12", F.col("f1") + F.col("f2"))
    key = ["study_1", "study_2", "chrom", "lead_pos_1", "lead_pos_2"]
    pair = Window.partitionBy(key)
    scaled = both.withColumns({f"top{i}": F.max(f"f{i}").over(pair) for i in ("1", "2", "12")})
    total = lambda i: (F.first(f"top{i}") + F.log(F.sum(F.exp(F.col(f"f{i}") - F.col(f"top{i}"))))).alias(f"s{i}")
    # S1 * S2 - S12 is the sum over pairs of different variants. Where one variant outweighs all others it
    # can't be had as a difference, so each variant is paired with the sum of those before it, both ways round.
    before = pair.orderBy("snpid").rowsBetween(Window.unboundedPreceding, -1)
    rest = lambda i: F.coalesce(F.sum(F.exp(F.col(f"f{i}") - F.col(f"top{i}"))).over(before), F.lit(0.0))
    crossed = F.exp(F.col("f1") - F.col("top1")) * rest(2) + F.exp(F.col("f2") - F.col("top2")) * rest(1)
    sums = scaled.withColumn("crossed", crossed).groupBy(key).agg(
        F.count("*").alias("n_shared"), total("1"), total("2"), total("12"),
        (F.first("top1") + F.first("top2") + F.log(F.sum("crossed"))).alias("different"),
        F.min(F.struct(-F.col("f12"), "snpid"))["snpid"].alias("top_snpid"),
    )
    shared = F.col("s12") + math.log(prior_both)
    others = [F.lit(0.0), F.col("s1") + math.log(prior_1), F.col("s2") + math.log(prior_2), F.col("different") + math.log(prior_1 * prior_2)]
    odds = sum((F.coalesce(F.exp(o - shared), F.lit(0.0)) for o in others), F.lit(0.0))
    return sums.select(*key, "n_shared", (1 / (1 + odds)).alias("p_shared"), "top_snpid")
