"""Inflation QC and row-level statistics per study.

Chi-square summaries run as one partial aggregation per study. The exact
median behind the genomic-control lambda never holds a study's values in one
buffer: a mergeable quantile sketch brackets the median, only the rows inside
the bracket are ranked, and the middle ranks are read off exactly (see
``grouped_median``). ``lambda_gc_approx`` stops at the sketch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.functions.normal import CHISQ1_MEDIAN, is_valid_p, p_to_z
from gwaspark.session import materialize

LOW_MEAN_CHISQ = 1.02
APPROX_ACCURACY = 10_000


def grouped_median(rows: DataFrame, key: str, value: str, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for an even count).

    Pass 1 keeps per group a count and a quantile sketch of bounded size; its
    quantiles at ``0.5 -+ 3 / accuracy`` bracket the middle ranks, since the
    sketch's rank error is at most ``n / accuracy``. Pass 2 counts the values
    below the bracket and ranks only the values inside it (a few multiples of
    ``n / accuracy`` per group), then reads the middle ranks. A group whose
    bracket does not hold both middle ranks falls back to an exact percentile.
    """
    v = F.col(value)
    eps = 3.0 / accuracy
    present = rows.where(v.isNotNull()).select(key, v.alias("_v"))
    stats = present.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_q"),
    ).select(key, "_n", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"))
    # One row per group.
    joined = present.join(F.broadcast(stats), key, "inner")
    below = joined.groupBy(key).agg(
        F.count_if(F.col("_v") < F.col("_lo")).alias("_below"),
        F.count_if((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))).alias("_inside"),
    )
    middle = joined.where((F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi")))
    ranked = middle.select(key, "_v", F.row_number().over(Window.partitionBy(key).orderBy("_v")).alias("_r"))
    k1 = F.floor((F.col("_n") + F.lit(1)) / F.lit(2))
    k2 = F.floor(F.col("_n") / F.lit(2)) + F.lit(1)
    checked = stats.join(below, key, "inner").select(
        key,
        (k1 - F.col("_below")).alias("_p1"),
        (k2 - F.col("_below")).alias("_p2"),
        ((F.col("_below") < k1) & (F.col("_below") + F.col("_inside") >= k2)).alias("_ok"),
    )
    picked = (
        ranked.join(F.broadcast(checked.where("_ok")), key, "inner")
        .where((F.col("_r") == F.col("_p1")) | (F.col("_r") == F.col("_p2")))
        .groupBy(key)
        .agg(F.avg("_v").alias("median"))
    )
    failed = checked.where(~F.col("_ok")).select(key)
    exact = present.join(F.broadcast(failed), key, "left_semi").groupBy(key).agg(F.median("_v").alias("median"))
    return picked.unionByName(exact)


def chisq_aggregates(chisq: Column) -> list[Column]:
    return [
        F.count(chisq).alias("n_snps"),
        F.avg(chisq).alias("mean_chisq"),
        F.max(chisq).alias("max_chisq"),
    ]


def chisq_qc(rows: DataFrame, key: str, z: str = "Z") -> DataFrame:
    """Per ``key``: SNP count, mean chi-square, lambda GC, max chi-square and the low-signal flag."""
    # Stored once: the summary and the median's passes all read these rows.
    chisq_rows = materialize(
        rows.where(F.col(z).isNotNull()).select(key, (F.col(z) * F.col(z)).alias("_chisq")), "chisq"
    )
    stats = chisq_rows.groupBy(key).agg(*chisq_aggregates(F.col("_chisq")))
    lam = grouped_median(chisq_rows, key, "_chisq").select(
        key, (F.col("median") / F.lit(CHISQ1_MEDIAN)).alias("lambda_gc")
    )
    return stats.join(lam, key, "left").select(
        key,
        "n_snps",
        "mean_chisq",
        "lambda_gc",
        "max_chisq",
        (F.col("mean_chisq") < F.lit(LOW_MEAN_CHISQ)).alias("low_mean"),
    )


def lambda_gc_approx(rows: DataFrame, key: str = "study_id", z: str = "Z", accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Per ``key``: exact SNP count and lambda from a sketch median (rank error at most n / accuracy)."""
    chisq = F.col(z) * F.col(z)
    return rows.where(F.col(z).isNotNull()).groupBy(key).agg(
        F.count(chisq).alias("n_snps"),
        (F.percentile_approx(chisq, 0.5, accuracy) / F.lit(CHISQ1_MEDIAN)).alias("lambda_gc_approx"),
    )


def finite_z_qc(sumstats: DataFrame, key: str = "study") -> DataFrame:
    """QC over rows with a finite Z."""
    finite = sumstats.where(F.col("Z").isNotNull() & ~F.isnan("Z") & (F.abs("Z") < F.lit(float("inf"))))
    return chisq_qc(finite, key)


def repeat_row_counts(gwas: DataFrame) -> DataFrame:
    """Per study: rows, distinct rows, exact repeats, and variants reported more than once.

    One chain over a single shuffle: rows are clustered by (study, chrom, pos),
    collapsed to exact rows with their counts, then to variants (upper-cased
    alleles), then to studies. Every grouping contains the clustering keys, so
    only the final per-study step shuffles again, on already-reduced rows.
    """
    clustered = gwas.repartition("study_id", "chrom", "pos")
    exact = clustered.groupBy(*gwas.columns).agg(F.count(F.lit(1)).alias("_n"))
    variants = exact.groupBy(
        "study_id", "chrom", "pos", F.upper("ref").alias("_uref"), F.upper("alt").alias("_ualt")
    ).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    named = (
        F.col("chrom").isNotNull() & F.col("pos").isNotNull() & F.col("_uref").isNotNull() & F.col("_ualt").isNotNull()
    )
    per_study = variants.groupBy("study_id").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_distinct").cast("bigint").alias("n_distinct_rows"),
        F.count_if(named & (F.col("_rows") > 1)).alias("n_repeated_variants"),
    )
    return per_study.select(
        "study_id",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_repeats"),
        "n_repeated_variants",
    )


def late_rows(gwas: DataFrame, late_after: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per study: first and last landing time, rows, and rows landing more than ``late_after`` after the first."""
    first = gwas.groupBy("study_id").agg(
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded")
    )
    seconds = int(late_after.total_seconds())
    joined = gwas.select("study_id", "loaded_at").join(first, "study_id", "inner")
    late = F.col("loaded_at") > F.col("first_loaded") + F.make_dt_interval(secs=F.lit(seconds))
    return joined.groupBy("study_id", "first_loaded", "last_loaded").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late")
    )


def valid_chisq_rows(gwas: DataFrame) -> DataFrame:
    """Association rows with a valid P and their chi-square, repeats included."""
    z = p_to_z("pval")
    return gwas.where(is_valid_p("pval")).select("study_id", "loaded_at", (z * z).alias("chisq"))


def running_chisq(gwas: DataFrame) -> DataFrame:
    """Per study: valid-P rows, mean and max chi-square."""
    return (
        valid_chisq_rows(gwas)
        .groupBy("study_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("chisq").alias("mean_chisq"),
            F.max("chisq").alias("max_chisq"),
        )
    )
