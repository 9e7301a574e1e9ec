"""Heritability split over the chromosomes.

Every chromosome is an annotation: its score is ``base`` for its own SNPs and 0
elsewhere. Since each SNP has one non-zero score, the normal equations hold
only each chromosome's own sums and the intercept. The intercept follows by
eliminating the chromosomes' coefficients, and each coefficient from it, so
neither a wide matrix nor a solver is needed. Leaving out a block changes only
the sums of the chromosomes that it touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.operators.ld_regression import BROADCAST_MAX_STUDIES, SUMS, regression_weight
from gwaspark.session import broadcast_if_small, materialize

# Relative size under which a difference of sums is rounding error.
LEAST = 1e-12


def chromosome_sums(capped: DataFrame, chrom_m: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The weighted sums by (study, block, chromosome), and each study's chromosomes with their M.

    ``capped`` has ``study, block, CHR, Z, N, l, w_ld``; ``chrom_m`` has ``CHR, m``.
    """
    y = F.col("Z") * F.col("Z")
    per = capped.groupBy("study", "CHR").agg(F.count("*").alias("n_snps"), F.sum(y).alias("_y"), F.sum(F.col("N") * F.col("l")).alias("_nl"))
    study = Window.partitionBy("study")
    total = lambda c: F.sum(c).over(study)
    sized = per.join(F.broadcast(chrom_m), "CHR", "left").withColumn("sm", total("m"))
    h0 = F.try_divide(total("_y") - total("n_snps"), total("_nl") / F.col("sm"))
    # One row per study and chromosome.
    terms = broadcast_if_small(sized.select("study", "CHR", "n_snps", "m", "sm", h0.alias("h0")), "chromosomes", BROADCAST_MAX_STUDIES)
    studies = terms.select("study", "sm", "h0").distinct()
    x = F.col("N") * F.col("l") / F.col("sm")
    rows = capped.join(studies, "study").select("study", "block", "CHR", x.alias("x"), y.alias("y"), "w_ld", "h0")
    w, x, y = regression_weight(F.col("h0"), F.lit(1.0), F.col("x"), F.col("w_ld")), F.col("x"), F.col("y")
    values = dict(zip(SUMS, (w, w * x, w * y, w * x * x, w * x * y), strict=True))
    sums = rows.groupBy("study", "block", "CHR").agg(F.count("*").alias("n"), *[F.sum(v).alias(s) for s, v in values.items()])
    return sums, terms


def _eliminated(sums: dict[str, Column], solvable: Column) -> dict[str, Column]:
    """A chromosome's part of the intercept's equation after its own coefficient is eliminated."""
    ratio = F.when(solvable, F.try_divide(sums["sx"], sums["sxx"]))
    return {"_top": sums["sy"] - ratio * sums["sxy"], "_below": sums["s1"] - ratio * sums["sx"], "_weight": sums["s1"]}


def h2_by_chromosome(capped: DataFrame, chrom_m: DataFrame) -> DataFrame:
    """Per study and chromosome: ``n_snps``, its share of M and its heritability with a jackknife error."""
    sums, terms = chromosome_sums(capped, chrom_m)
    sums = materialize(sums, "chromosome-sums", small=True)
    whole = sums.groupBy("study", "CHR").agg(F.sum("n").alias("t_n"), *[F.sum(s).alias(f"t_{s}") for s in SUMS])
    # Block -1 is the full fit: it leaves nothing out.
    blocks = sums.select("study", "block").distinct()
    blocks = blocks.unionByName(blocks.select("study", F.lit(-1).alias("block")).distinct())
    grid = blocks.join(whole, "study").join(sums, ["study", "block", "CHR"], "left")
    left = {s: F.col(f"t_{s}") - F.coalesce(s, F.lit(0.0)) for s in SUMS}
    solvable = (F.col("t_n") > F.coalesce("n", F.lit(0))) & (left["sxx"] > LEAST * F.col("t_sxx"))
    parts = grid.select("study", "block", "CHR", *[left[s].alias(s) for s in ("sx", "sxx", "sxy")], *[v.alias(k) for k, v in _eliminated(left, solvable).items()])
    fit = Window.partitionBy("study", "block")
    every = F.count("_below").over(fit) == F.count(F.lit(1)).over(fit)
    determined = F.sum("_below").over(fit) > LEAST * F.sum("_weight").over(fit)
    intercept = F.when(every & determined, F.sum("_top").over(fit) / F.sum("_below").over(fit))
    coefficients = parts.withColumn("_a", intercept).withColumn("b", F.try_divide(F.col("sxy") - F.col("_a") * F.col("sx"), F.col("sxx")))
    deleted = F.when(F.col("block") >= 0, F.col("b"))
    n_blocks = F.count_if(F.col("block") >= 0)
    error = F.when(F.count(deleted) == n_blocks, F.sqrt((n_blocks - 1) * F.var_pop(deleted)))
    fitted = coefficients.groupBy("study", "CHR").agg(F.max(F.when(F.col("block") < 0, F.col("b"))).alias("_b"), error.alias("_se"))
    share = F.col("m") / F.col("sm")
    return terms.join(fitted, ["study", "CHR"]).select(
        "study", F.col("CHR").alias("chrom"), "n_snps", share.alias("m_share"),
        (F.col("_b") * share).alias("h2_chrom"), F.when(F.col("_b").isNotNull(), F.col("_se") * share).alias("h2_chrom_se"),
    )
