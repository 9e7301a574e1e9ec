"""Combine and compare studies whose effects were oriented by ``operators.harmonise``.

All functions take its rows, one for each study and variant. Sums of squared differences
are taken around a mean that is known first, since the difference of two large sums would
lose the small disagreement that they measure. The mean comes from a window with the same
keys as the grouping after it, so both use one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.functions.normal import chisq_upper_tail, is_valid_p, p_to_z, two_sided_p
from gwaspark.operators.loci import significant_loci
from gwaspark.operators.lookup import sized_for_broadcast
from gwaspark.operators.qc import grouped_median
from gwaspark.session import materialize

VARIANT = ["chrom", "pos", "ref", "alt"]


def meta_analysis(harmonised: DataFrame, studies: list[str] | None = None) -> DataFrame:
    """Fixed-effect meta-analysis of every variant over ``studies`` (all by default), with a test of their agreement."""
    rows = harmonised if studies is None else harmonised.where(F.col("study_id").isin(studies))
    # The order within a variant makes the sums independent of how the rows arrive.
    variant = Window.partitionBy(VARIANT).orderBy("study_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weighed = rows.withColumn("w", 1 / F.col("se") / F.col("se"))
    weighed = weighed.withColumns({"total": F.sum("w").over(variant), "sum": F.sum(F.col("w") * F.col("beta")).over(variant)})
    away = F.col("beta") - F.col("mean")
    combined = weighed.withColumn("mean", F.col("sum") / F.col("total")).groupBy(VARIANT).agg(
        F.count("*").alias("n_studies"),
        F.sum("n_total").alias("n_total"),
        F.first("mean").alias("beta"),
        (1 / F.sqrt(F.first("total"))).alias("se"),
        F.sum(F.col("w") * away * away).alias("q"),
    )
    combined = combined.withColumns({"q": F.when(F.col("n_studies") > 1, F.col("q")), "z": F.try_divide("beta", "se")})
    tests = {"pval": two_sided_p("z"), "q_pval": chisq_upper_tail("q", F.col("n_studies") - 1)}
    return combined.withColumns(tests).select(*VARIANT, "n_studies", "n_total", "beta", "se", "pval", "q", "q_pval")


def causal_effects(harmonised: DataFrame) -> DataFrame:
    """For every two studies, the effect of the first trait on the second by Mendelian randomisation.

    The first study's independent significant variants are the instruments. Their effects on the
    second trait are regressed on those on the first, weighted by the second's precision. The
    error grows with the instruments' disagreement. ``harmonised`` is read three times; store it first.
    """
    leads = significant_loci(harmonised).select("study_id", *VARIANT)
    leads = sized_for_broadcast(leads)
    exposures = harmonised.join(leads, ["study_id", *VARIANT], "left_semi")
    instruments = sized_for_broadcast(exposures.select(F.col("study_id").alias("exposure"), *VARIANT, F.col("beta").alias("x")))
    outcomes = harmonised.select(F.col("study_id").alias("outcome"), *VARIANT, F.col("beta").alias("y"), "se")
    pairs = outcomes.join(instruments, VARIANT).where("exposure <> outcome")
    x, y, w = F.col("x"), F.col("y"), 1 / F.col("se") / F.col("se")
    pair = Window.partitionBy("exposure", "outcome")
    sums = pairs.withColumns({"d": F.sum(x * x * w).over(pair), "xy": F.sum(x * y * w).over(pair)})
    away = y - F.col("slope") * x
    fits = sums.withColumn("slope", F.try_divide("xy", "d")).groupBy("exposure", "outcome").agg(
        F.count("*").alias("n_instruments"),
        F.first("slope").alias("effect"),
        F.first("d").alias("d"),
        F.sum(away * away * w).alias("q"),
    )
    n = F.col("n_instruments")
    fits = fits.withColumn("q", F.when(n > 1, F.col("q")))
    spread = F.greatest(F.lit(1.0), F.try_divide(F.col("q"), n - 1))  # a missing q leaves 1
    fits = fits.withColumn("effect_se", F.when(F.col("d") > 0, F.sqrt(F.try_divide(spread, F.col("d")))))
    fits = fits.withColumn("z", F.try_divide("effect", "effect_se"))
    return fits.select("exposure", "outcome", "n_instruments", "effect", "effect_se", two_sided_p("z").alias("pval"), "q")


def study_consistency(harmonised: DataFrame, min_studies: int = 3, eaf_off: float = 0.2, z_off: float = 0.1) -> DataFrame:
    """Per study, signs of exchanged alleles, of effects that don't fit their P-values, and of wrong sample sizes.

    Frequencies are compared with each variant's median over the studies, if at least
    ``min_studies`` give one. ``trait_sd`` is the trait's standard deviation that errors,
    frequencies and sample sizes imply; it is near 1 for a standardised trait.
    """
    eaf, n = F.col("eaf"), F.col("n_total")
    finite = F.when(F.abs("eaf") < float("inf"), eaf)
    variant = Window.partitionBy(VARIANT)
    usual = F.when(F.count("eaf").over(variant) >= min_studies, F.median("eaf").over(variant))
    implied = F.col("se") * F.sqrt(2 * eaf * (1 - eaf) * n)
    rows = harmonised.withColumn("eaf", finite).withColumns(
        {
            "usual": F.when(eaf.isNotNull(), usual),
            "p_off": is_valid_p("pval") & (F.abs(p_to_z("pval") - F.abs(F.col("beta") / F.col("se"))) > z_off),
            "sd": F.when((eaf > 0) & (eaf < 1) & (n > 0), implied),
        }
    )
    rows = materialize(rows.select("study_id", F.when(F.col("usual").isNotNull(), eaf).alias("eaf"), "usual", "p_off", "sd"), "compared")
    varied = (F.min("eaf") < F.max("eaf")) & (F.min("usual") < F.max("usual"))
    counts = rows.groupBy("study_id").agg(
        F.count("*").alias("n_variants"),
        F.count("usual").alias("n_compared"),
        F.when(varied, F.try_divide(F.covar_pop("eaf", "usual"), F.stddev_pop("eaf") * F.stddev_pop("usual"))).alias("eaf_corr"),
        F.count_if(F.abs(F.col("eaf") - F.col("usual")) > eaf_off).alias("n_eaf_off"),
        F.count_if("p_off").alias("n_p_off"),
    )
    middle = grouped_median(rows.where("sd is not null").select("study_id", "sd"), "study_id", "sd")
    return counts.join(middle.select("study_id", F.col("median").alias("trait_sd")), "study_id", "left")
