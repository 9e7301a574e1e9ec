"""The LD score regression input: sumstats merged with LD scores, weights and SNP counts.

Rows are one per (study, SNP) and bounded by the LD panel, so every per-study
step here is a partial aggregation or a small per-study table joined back.
Per study, an annotation whose LD score takes one value over the study's SNPs
is dropped together with its M; the kept names, scores and Ms travel with each
row as aligned arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.operators.ld_regression import BROADCAST_MAX_STUDIES
from gwaspark.session import broadcast_if_small, materialize
from gwaspark.sources.tables import annotation_columns, quoted

DEFAULT_BLOCKS = 200
MIN_SNPS_PER_BLOCK = 1_000
CHISQ_CAP_FLOOR = 80.0
CHISQ_CAP_PER_N = 0.001


def m_totals(annot_counts: DataFrame) -> DataFrame:
    """Per annotation: M summed over its per-chromosome count lines."""
    return annot_counts.groupBy("annot").agg(F.sum("m").alias("m_total"))


def finite(c: Column) -> Column:
    """True for finite numbers; null, NaN (which Spark orders above infinity) and infinities fail."""
    return F.abs(c) < F.lit(float("inf"))


def merge_ld(sumstats: DataFrame, ld_scores: DataFrame, ld_weights: DataFrame, annotations: list[str]) -> DataFrame:
    """Inner joins on SNP with the LD scores and the weight LD scores."""
    scores = ld_scores.select("SNP", "CHR", "BP", *map(quoted, annotations))
    weights = ld_weights.select("SNP", "w_ld")
    return sumstats.join(scores, "SNP", "inner").join(weights, "SNP", "inner")


def valid_regression_rows(merged: DataFrame) -> DataFrame:
    """Drop rows with an infinite (or missing) Z or with N <= 0."""
    return merged.where(finite(F.col("Z")) & (F.col("N") > F.lit(0.0)))


def score_ranges(rows: DataFrame, annotations: list[str]) -> DataFrame:
    """Per (study, annotation): min and max LD score over the study's rows."""
    aggs = []
    for i, a in enumerate(annotations):
        aggs += [F.min(quoted(a)).alias(f"min_{i}"), F.max(quoted(a)).alias(f"max_{i}")]
    wide = rows.groupBy("study").agg(*aggs)
    stack = ", ".join(f"{i}, min_{i}, max_{i}" for i in range(len(annotations)))
    ranges = wide.selectExpr("study", f"stack({len(annotations)}, {stack}) AS (idx, min_score, max_score)")
    names = F.array(*map(F.lit, annotations))
    return ranges.select("study", F.get(names, F.col("idx")).alias("annot"), "idx", "min_score", "max_score")


def constant_annotations(rows: DataFrame, annot_counts: DataFrame, annotations: list[str]) -> DataFrame:
    """Per (study, annotation): score range, whether it is dropped as constant, and its M."""
    ranges = score_ranges(rows, annotations)
    return ranges.join(m_totals(annot_counts), "annot", "left").select(
        "study",
        "annot",
        "idx",
        "min_score",
        "max_score",
        (F.col("min_score") == F.col("max_score")).alias("dropped"),
        F.col("m_total").alias("m"),
    )


def kept_annotations(constants: DataFrame) -> DataFrame:
    """Per study: kept annotation names, their Ms and their positions, in panel order."""
    kept = constants.where(~F.col("dropped"))
    per_study = kept.groupBy("study").agg(
        F.array_sort(F.collect_list(F.struct("idx", "annot", "m"))).alias("_kept")
    )
    all_studies = constants.select("study").distinct()
    out = all_studies.join(per_study, "study", "left")
    kept_arr = F.coalesce(F.col("_kept"), F.array().cast("array<struct<idx:int,annot:string,m:double>>"))
    return out.select(
        "study",
        F.transform(kept_arr, lambda s: s["annot"]).alias("annots"),
        F.transform(kept_arr, lambda s: s["m"]).alias("m"),
        F.transform(kept_arr, lambda s: s["idx"]).alias("_idx"),
    )


def assemble(
    sumstats: DataFrame,
    ld_scores: DataFrame,
    ld_weights: DataFrame,
    annot_counts: DataFrame,
    annotations: list[str] | None = None,
) -> DataFrame:
    """Regression rows: ``study, SNP, CHR, BP, Z, N, w_ld, annots, ld, m``; constant annotations dropped per study.

    ``sumstats`` has ``study, SNP, Z, N``; without ``annotations`` all of the LD scores' are
    taken. A study with no annotation left keeps
    its rows with empty arrays and is reported as not fittable downstream.
    """
    annotations = list(annotations or annotation_columns(ld_scores))
    # Stored once: the rows feed both the per-study constant check and the join back.
    rows = materialize(valid_regression_rows(merge_ld(sumstats, ld_scores, ld_weights, annotations)), "merged")
    kept = kept_annotations(constant_annotations(rows, annot_counts, annotations))
    places = F.sequence(F.lit(0), F.lit(len(annotations) - 1))
    kept = kept.withColumn("_keep", F.transform(places, lambda i: F.array_contains("_idx", i))).drop("_idx")
    joined = rows.join(broadcast_if_small(kept, "kept", BROADCAST_MAX_STUDIES), "study", "inner")
    ld = F.filter(F.array(*map(quoted, annotations)), lambda _, i: F.get("_keep", i))
    return joined.select(
        "study", "SNP", "CHR", "BP", "Z", "N", "w_ld", "annots", ld.alias("ld"), "m"
    )


def stage_counts(
    sumstats: DataFrame, ld_scores: DataFrame, ld_weights: DataFrame, assembled: DataFrame, chisq_max: float | None = None
) -> DataFrame:
    """Per parsed study: rows read, in the LD panel, also in the weights, valid, and under the cap (or the default one)."""
    panel = ld_scores.select("SNP", F.lit(True).alias("_in_ref"))
    weights = ld_weights.select("SNP", F.lit(True).alias("_in_w"))
    flagged = sumstats.join(panel, "SNP", "left").join(weights, "SNP", "left")
    in_ref = F.col("_in_ref").isNotNull()
    merged = flagged.groupBy("study").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(in_ref).alias("n_ref_ld"),
        F.count_if(in_ref & F.col("_in_w").isNotNull()).alias("n_w_ld"),
    )
    capped = cap_report(assembled, chisq_max).select("study", F.col("n_before").alias("_valid"), F.col("n_after").alias("_capped"))
    zero = F.lit(0).cast("bigint")
    return merged.join(capped, "study", "left").select(
        "study",
        "n_read",
        "n_ref_ld",
        "n_w_ld",
        F.coalesce("_valid", zero).alias("n_valid"),
        F.coalesce("_capped", zero).alias("n_capped"),
    )


def default_cap(max_n: Column) -> Column:
    """The partitioned fit's default chi-square cap: ``max(80, 0.001 * max N)``."""
    return F.greatest(F.lit(CHISQ_CAP_FLOOR), max_n * F.lit(CHISQ_CAP_PER_N))


def chisq_caps(rows: DataFrame, chisq_max: float | None = None) -> DataFrame:
    """Per study: largest N and the chi-square cap (the default, or one value for all)."""
    agg = rows.groupBy("study").agg(F.max("N").alias("max_n"))
    cap = F.lit(float(chisq_max)) if chisq_max is not None else default_cap(F.col("max_n"))
    return agg.select("study", "max_n", cap.alias("chisq_max"))


def with_caps(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Attach each study's ``chisq_max``; the rows stay where they are unless there are very many studies."""
    return rows.join(broadcast_if_small(caps.select("study", "chisq_max"), "caps", BROADCAST_MAX_STUDIES), "study", "inner")


def apply_cap(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Keep rows with ``Z^2 < chisq_max`` strictly (equality is removed)."""
    return with_caps(rows, caps).where(F.col("Z") * F.col("Z") < F.col("chisq_max")).drop("chisq_max")


def cap_report(rows: DataFrame, chisq_max: float | None = None) -> DataFrame:
    """Per study: the cap and the rows before, removed and after."""
    joined = with_caps(rows, chisq_caps(rows, chisq_max))
    removed = F.col("Z") * F.col("Z") >= F.col("chisq_max")
    return joined.groupBy("study", "chisq_max").agg(
        F.count(F.lit(1)).alias("n_before"), F.count_if(removed).alias("n_removed")
    ).select("study", "chisq_max", "n_before", "n_removed", (F.col("n_before") - F.col("n_removed")).alias("n_after"))


def outlier_snps(rows: DataFrame) -> DataFrame:
    """Rows the default cap removes: ``Z^2 >= chisq_max``."""
    chisq = F.col("Z") * F.col("Z")
    return (
        with_caps(rows, chisq_caps(rows))
        .where(chisq >= F.col("chisq_max"))
        .select("study", "SNP", "Z", "N", chisq.alias("chisq"), "chisq_max")
    )


def jackknife_blocks(rows: DataFrame, n_blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Assign ``block = floor(rank * B / n)``, ranking a study's rows by (CHR, BP, SNP); ``B = min(n, n_blocks)``.

    Ranks are computed within (study, CHR) and offset by the counts of the
    study's earlier chromosomes, so no window holds more than one chromosome
    of one study.
    """
    per_chr = rows.groupBy("study", "CHR").agg(F.count(F.lit(1)).alias("_n_chr"))
    w_study = Window.partitionBy("study").orderBy("CHR").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chr.select(
        "study",
        "CHR",
        F.coalesce(F.sum("_n_chr").over(w_study), F.lit(0)).cast("bigint").alias("_offset"),
        F.sum("_n_chr").over(Window.partitionBy("study")).cast("bigint").alias("_n"),
    )
    w_chr = Window.partitionBy("study", "CHR").orderBy("BP", "SNP")
    ranked = rows.withColumn("_rn", F.row_number().over(w_chr)).join(offsets, ["study", "CHR"], "inner")
    rank = F.col("_offset") + F.col("_rn") - F.lit(1)
    n_b = F.least(F.col("_n"), F.lit(n_blocks))
    block = F.floor(rank * n_b / F.col("_n")).cast("int")
    return ranked.withColumn("block", block).withColumn("n_blocks", n_b.cast("int")).drop(
        "_rn", "_offset", "_n"
    )


def few_snps(rows: DataFrame, min_snps: int = DEFAULT_BLOCKS * MIN_SNPS_PER_BLOCK) -> DataFrame:
    return rows.groupBy("study").agg(F.count(F.lit(1)).alias("n_snps")).withColumn(
        "few_snps", F.col("n_snps") < F.lit(min_snps)
    )
