"""Partitioned heritability: one coefficient per annotation, with overlap-aware enrichment.

Model: ``E[chi^2] = a + sum_c b_c * X_c`` with ``X_c = N * l_c / SM`` and ``SM``
the summed M of the kept annotations; ``tau_c = b_c / SM`` and
``h2_c = tau_c * M_c``. One weighted fit with ``w(h0, a0 = 1)``.

Executors reduce each batch of SNP rows to the normal equations of the studies and
blocks in it, ``X'WX`` and ``X'Wy``, by matrix products. Only those sums reach a
grouped pandas solve, which adds them up and returns the full coefficients and
each leave-one-block-out refit. Everything after the solve
(standard errors, covariance, overlap, enrichment) is Spark SQL again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gwaspark.operators.ld_regression import BROADCAST_MAX_STUDIES, regression_weight
from gwaspark.operators.regression_input import apply_cap, chisq_caps, jackknife_blocks
from gwaspark.session import materialize
from gwaspark.sources.tables import annotation_columns, quoted

SOLVED_SCHEMA = T.StructType(
    [
        T.StructField("study", T.StringType()),
        T.StructField("block", T.IntegerType()),
        T.StructField("coef", T.ArrayType(T.DoubleType())),
    ]
)


def _grouped(batch: pa.RecordBatch, keys: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """An example row and all rows of each combination of ``keys`` in a batch."""
    codes = [np.unique(batch.column(k).to_numpy(zero_copy_only=False), return_inverse=True)[1] for k in keys]
    order = np.lexsort(codes)
    changed = np.any([np.diff(c[order]) != 0 for c in codes], axis=0) if len(order) > 1 else np.empty(0, bool)
    for rows in np.split(order, np.flatnonzero(changed) + 1):
        if len(rows):
            yield int(rows[0]), rows


def _matrix(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Equally long arrays of numbers as a matrix; missing numbers are 0."""
    taken = column.take(pa.array(rows))
    return taken.flatten().fill_null(0.0).to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _numbers(column: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Numbers of some rows; missing ones are NaN."""
    return column.to_numpy(zero_copy_only=False).astype(float)[rows]


def normal_equation_sums(rows: DataFrame) -> DataFrame:
    """Partial sums of the normal equations by study and block: ``xtwx`` (by rows) and ``xtwy``.

    ``rows`` has ``study, block, n_annots``, the weight ``w``, the response ``y`` and the
    regressors ``X``; the first coefficient is the intercept. Each Arrow batch gives one
    matrix product for every study and block in it, for any number of annotations.
    """

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, xtwx, xtwy = [], [], []
            for example, group in _grouped(batch, ["study", "block"]):
                x = _matrix(batch.column("X"), group)
                x = np.column_stack([np.ones(len(group)), x])
                weighted = x.T * _numbers(batch.column("w"), group)
                first.append(example)
                xtwx.append((weighted @ x).ravel())
                xtwy.append(weighted @ _numbers(batch.column("y"), group))
            keys = [batch.column(k).take(pa.array(first, pa.int64())) for k in ("study", "block", "n_annots")]
            sums = [pa.array(s, pa.list_(pa.float64())) for s in (xtwx, xtwy)]
            yield pa.RecordBatch.from_arrays(keys + sums, names=["study", "block", "n_annots", "xtwx", "xtwy"])

    ddl = "study string, block int, n_annots int, xtwx array<double>, xtwy array<double>"
    return rows.select("study", "block", "n_annots", "w", "y", "X").mapInArrow(multiply, ddl)


def _solved(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The unique solution of the normal equations, or NaN if the columns are dependent up to rounding."""
    scale = np.sqrt(np.diag(a))
    if not len(b) or not np.isfinite(a).all() or (scale <= 0).any() or np.linalg.eigvalsh(a / np.outer(scale, scale))[0] < 1e-12:
        return np.full(b.shape, np.nan)
    return np.linalg.solve(a, b)


def _solve_group(intercept: float | None = None):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        study = pdf["study"].iloc[0]
        p = int(pdf["n_annots"].iloc[0]) + 1
        numbers, at = np.unique(pdf["block"].to_numpy(), return_inverse=True)
        nb = len(numbers)
        a_blocks, b_blocks = np.zeros((nb, p, p)), np.zeros((nb, p))
        for block, xtwx, xtwy in zip(at, pdf["xtwx"], pdf["xtwy"], strict=True):
            a_blocks[block] += np.reshape(xtwx, (p, p))
            b_blocks[block] += xtwy
        a_tot = a_blocks.sum(axis=0)
        b_tot = b_blocks.sum(axis=0)

        def fit(a, b):
            if p == 1:
                return np.full(p, np.nan)
            if intercept is None:
                return _solved(a, b)
            return np.append(intercept, _solved(a[1:, 1:], b[1:] - intercept * a[0, 1:]))

        full = fit(a_tot, b_tot)
        deletes = [fit(a_tot - a_blocks[i], b_tot - b_blocks[i]) for i in range(nb)]
        coefs = [full, *deletes]
        out_blocks = [-1, *numbers.tolist()]
        return pd.DataFrame(
            {
                "study": [study] * (nb + 1),
                "block": out_blocks,
                "coef": [[None if not np.isfinite(x) else float(x) for x in c] for c in coefs],
            }
        )

    return solve


def capped_rows(assembled: DataFrame, chisq_max: float | None = None, n_blocks: int = 200) -> DataFrame:
    """Rows under the partitioned cap with their jackknife block (blocks counted after the cap)."""
    return jackknife_blocks(apply_cap(assembled, chisq_caps(assembled, chisq_max)), n_blocks)


def study_terms(capped: DataFrame) -> DataFrame:
    """Per study: kept annotations, their Ms, SM, n, start values h0 and a0 = 1, and y statistics."""
    sm = F.aggregate(F.col("m"), F.lit(0.0), lambda acc, v: acc + v)
    x = F.aggregate(F.col("ld"), F.lit(0.0), lambda acc, v: acc + v) * F.col("N") / sm
    y = F.col("Z") * F.col("Z")
    agg = capped.groupBy("study").agg(
        F.first("annots").alias("annots"),
        F.first("m").alias("m"),
        F.first(sm).alias("sm"),
        F.count(F.lit(1)).alias("n_snps"),
        F.avg(y).alias("mean_chisq"),
        F.avg(x).alias("_mx"),
        F.max("n_blocks").alias("n_blocks"),
    )
    h0 = F.try_divide(F.col("mean_chisq") - F.lit(1.0), F.col("_mx"))
    return agg.select("study", "annots", "m", "sm", "n_snps", "mean_chisq", "n_blocks", h0.alias("h0"))


def fit_partitioned(
    capped: DataFrame, intercept: float | None = None
) -> tuple[DataFrame, DataFrame]:
    """Returns ``(solved, terms)``: ``solved`` has ``study, block, coef`` (block -1 is the full fit)."""
    terms = materialize(study_terms(capped), "terms", small=True)
    n_studies = terms.count()
    side = F.broadcast(terms) if n_studies <= BROADCAST_MAX_STUDIES else terms
    joined = capped.join(side.select("study", "sm", "h0", F.size("annots").alias("n_annots")), "study", "inner")
    scaled = F.transform(F.col("ld"), lambda l: l * F.col("N") / F.col("sm"))
    rows = joined.select(
        "study",
        "block",
        "n_annots",
        scaled.alias("X"),
        (F.col("Z") * F.col("Z")).alias("y"),
        regression_weight(
            F.col("h0"), F.lit(1.0 if intercept is None else float(intercept)), F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + v), F.col("w_ld")
        ).alias("w"),
    )
    solved = normal_equation_sums(rows).groupBy("study").applyInPandas(_solve_group(intercept), SOLVED_SCHEMA)
    return solved, terms


def coefficient_rows(solved: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (study, block, annotation): ``tau`` and ``h2_c``; ``block = -1`` is the full fit."""
    joined = solved.join(terms.select("study", "annots", "m", "sm"), "study", "inner")
    exploded = joined.select(
        "study", "block", "coef", "sm", F.posexplode(F.arrays_zip("annots", "m")).alias("pos", "am")
    )
    tau = F.get(F.col("coef"), F.col("pos") + 1) / F.col("sm")
    return exploded.select(
        "study",
        "block",
        F.col("pos").cast("int").alias("pos"),
        F.col("am.annots").alias("annot"),
        tau.alias("tau"),
        (tau * F.col("am.m")).alias("h2_annot"),
    )


def _se(col: str, n_blocks: Column) -> Column:
    """Null unless every leave-one-block-out refit has a value."""
    missing = F.count_if((F.col("block") >= 0) & F.col(col).isNull())
    return F.when(missing == 0, F.sqrt((n_blocks - F.lit(1)) * F.var_pop(F.when(F.col("block") >= 0, F.col(col)))))


def annotation_estimates(coefs: DataFrame, terms: DataFrame) -> DataFrame:
    """Per (study, annot): tau, tau_se, h2_annot, h2_annot_se."""
    joined = coefs.join(terms.select("study", "n_blocks"), "study", "inner")
    return joined.groupBy("study", "annot", "pos").agg(
        F.max(F.when(F.col("block") < 0, F.col("tau"))).alias("tau"),
        _se("tau", F.max("n_blocks")).alias("tau_se"),
        F.max(F.when(F.col("block") < 0, F.col("h2_annot"))).alias("h2_annot"),
        _se("h2_annot", F.max("n_blocks")).alias("h2_annot_se"),
    )


def summary(solved: DataFrame, coefs: DataFrame, terms: DataFrame, lambda_gc: DataFrame) -> DataFrame:
    """Per study: n_snps, h2 (sum of h2_c), h2_se, intercept, intercept_se, mean_chisq, lambda_gc, ratio."""
    total = coefs.groupBy("study", "block").agg(F.sum("h2_annot").alias("h2"))
    inter = solved.select("study", "block", F.get(F.col("coef"), 0).alias("intercept"))
    per_block = total.join(inter, ["study", "block"], "inner").join(terms.select("study", "n_blocks"), "study")
    est = per_block.groupBy("study").agg(
        F.max(F.when(F.col("block") < 0, F.col("h2"))).alias("h2"),
        _se("h2", F.max("n_blocks")).alias("h2_se"),
        F.max(F.when(F.col("block") < 0, F.col("intercept"))).alias("intercept"),
        _se("intercept", F.max("n_blocks")).alias("intercept_se"),
    )
    out = terms.select("study", "n_snps", "mean_chisq").join(est, "study", "left").join(lambda_gc, "study", "left")
    ratio = F.when(F.col("mean_chisq") > F.lit(1.0), F.try_divide(F.col("intercept") - F.lit(1.0), F.col("mean_chisq") - F.lit(1.0)))
    return out.select(
        "study", "n_snps", "h2", "h2_se", "intercept", "intercept_se", "mean_chisq", "lambda_gc", ratio.alias("ratio")
    )


def part_deletes(coefs: DataFrame) -> DataFrame:
    return coefs.where(F.col("block") >= 0).select("study", "block", "annot", F.col("tau").alias("tau_delete"))


def total_deletes(coefs: DataFrame) -> DataFrame:
    """Per (study, block): the leave-one-block-out total h2."""
    return (
        coefs.where(F.col("block") >= 0)
        .groupBy("study", "block")
        .agg(F.sum("h2_annot").alias("h2_delete"))
    )


def jackknife_cov(solved: DataFrame, terms: DataFrame) -> DataFrame:
    """Per study and ordered annotation pair: ``(B - 1) * covar_pop`` over blocks of the delete taus.

    Null unless every leave-one-block-out refit has a value, like the standard errors.

    Pairs come from the annotation index arrays (C^2 per block, C is the
    annotation count), not from joining rows.
    """
    joined = solved.where(F.col("block") >= 0).join(terms.select("study", "annots", "sm", "n_blocks"), "study")
    idx = F.sequence(F.lit(0), F.size("annots") - F.lit(1))
    pairs = joined.select(
        "study", "block", "annots", "coef", "sm", "n_blocks", F.explode(idx).alias("i")
    ).select("*", F.explode(idx).alias("j"))
    tau_i = F.get(F.col("coef"), F.col("i") + 1) / F.col("sm")
    tau_j = F.get(F.col("coef"), F.col("j") + 1) / F.col("sm")
    cov = pairs.groupBy("study", "i", "j").agg(
        F.first(F.get(F.col("annots"), F.col("i"))).alias("annot_i"),
        F.first(F.get(F.col("annots"), F.col("j"))).alias("annot_j"),
        F.when(F.count(tau_i + tau_j) == F.count(F.lit(1)), (F.max("n_blocks") - F.lit(1)) * F.covar_pop(tau_i, tau_j)).alias("cov"),
    )
    return cov.select("study", "annot_i", "annot_j", "cov")


def annot_overlap(snp_annot: DataFrame, annotations: list[str] | None = None) -> DataFrame:
    """SNPs shared by each ordered annotation pair (diagonal: sizes) and all SNPs, in one pass."""
    names = list(annotations or annotation_columns(snp_annot))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, n = np.zeros((len(names), len(names))), 0
        for batch in batches:
            # Counts stay exact in doubles.
            member = np.column_stack([c.fill_null(0).to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            shared, n = shared + member.T @ member, n + batch.num_rows
        pairs = [pa.array(np.repeat(names, len(names)), pa.string()), pa.array(names * len(names), pa.string())]
        counts = [pa.array(shared.ravel().astype(np.int64)), pa.array(np.full(shared.size, n))]
        yield pa.RecordBatch.from_arrays(pairs + counts, names=["annot_i", "annot_j", "n_overlap", "n_total"])

    counted = snp_annot.select(*[F.col(quoted(a)).alias(f"a{i}") for i, a in enumerate(names)]).mapInArrow(count, "annot_i string, annot_j string, n_overlap long, n_total long")
    return counted.groupBy("annot_i", "annot_j").agg(F.sum("n_overlap").alias("n_overlap"), F.sum("n_total").alias("n_total"))


def overlap_enrichment(coefs: DataFrame, terms: DataFrame, overlap: DataFrame) -> DataFrame:
    """Per (study, annot): prop_snps, prop_h2 and enrichment, with jackknife SEs over block delete values.

    ``prop_h2_c = sum_d (O_cd / O_dd) * h2_d / h2`` over kept annotations ``d``
    with ``O_dd > 0``; ``enrichment_c = prop_h2_c / prop_snps_c``.
    """
    o = overlap.select("annot_i", "annot_j", "n_overlap", "n_total")
    diag = o.where(F.col("annot_i") == F.col("annot_j")).select(
        F.col("annot_i").alias("d"), F.col("n_overlap").alias("o_dd")
    )
    pair = o.join(diag, F.col("annot_j") == F.col("d"), "inner").select(
        F.col("annot_i").alias("c"), "d", "n_overlap", "o_dd", "n_total"
    )
    h2d = coefs.select("study", "block", F.col("annot").alias("d"), "h2_annot")
    sized = diag.where("o_dd > 0").select(F.col("d").alias("annot"))
    total = coefs.join(F.broadcast(sized), "annot").groupBy("study", "block").agg(F.sum("h2_annot").alias("h2"))
    kept_c = coefs.select("study", F.col("annot").alias("c"), F.col("pos").alias("c_pos")).distinct()
    rows = (
        h2d.join(F.broadcast(pair), "d", "inner")
        .where(F.col("o_dd") > 0)
        .join(kept_c, ["study", "c"], "inner")
        .groupBy("study", "block", "c", "c_pos", "n_total")
        .agg(F.sum(F.col("n_overlap") / F.col("o_dd") * F.col("h2_annot")).alias("_num"))
        .join(total, ["study", "block"], "inner")
    )
    size_c = diag.select(F.col("d").alias("c"), F.col("o_dd").alias("o_cc"))
    rows = rows.join(F.broadcast(size_c), "c", "inner")
    prop_snps = F.col("o_cc") / F.col("n_total")
    prop_h2 = F.try_divide(F.col("_num"), F.col("h2"))
    enrich = F.try_divide(prop_h2, prop_snps)
    per_block = rows.select("study", "block", "c", "c_pos", prop_snps.alias("prop_snps"), prop_h2.alias("prop_h2"), enrich.alias("enrichment"))
    joined = per_block.join(terms.select("study", "n_blocks"), "study", "inner")
    out = joined.groupBy("study", "c", "c_pos").agg(
        F.max(F.when(F.col("block") < 0, F.col("prop_snps"))).alias("prop_snps"),
        F.max(F.when(F.col("block") < 0, F.col("prop_h2"))).alias("prop_h2"),
        _se("prop_h2", F.max("n_blocks")).alias("prop_h2_se"),
        F.max(F.when(F.col("block") < 0, F.col("enrichment"))).alias("enrichment"),
        _se("enrichment", F.max("n_blocks")).alias("enrichment_se"),
    )
    return out.select(
        "study", F.col("c").alias("annot"), "c_pos", "prop_snps", "prop_h2", "prop_h2_se", "enrichment", "enrichment_se"
    )


def coefficient_table(estimates: DataFrame) -> DataFrame:
    z = F.when((F.col("tau_se") != F.lit(0.0)) & F.col("tau_se").isNotNull(), F.col("tau") / F.col("tau_se"))
    return estimates.select(
        "study", "annot", "pos", F.col("tau").alias("coefficient"), F.col("tau_se").alias("coefficient_se"), z.alias("coefficient_z")
    )


def ld_condition_numbers(assembled: DataFrame) -> DataFrame:
    """Per study: the ratio of the largest to the smallest singular value of its kept, unscaled LD scores.

    Every batch is reduced to its triangular QR factor, and a study's factors to one. The
    scores are never squared, so large ratios keep their digits; only scores that depend on
    each other up to rounding give null.
    """

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, factors = [], []
            for example, group in _grouped(batch, ["study"]):
                scores = _matrix(batch.column("ld"), group)
                first.append(example)
                factors.append((np.linalg.qr(scores, mode="r") if scores.size else scores).ravel())
            keys = [batch.column(k).take(pa.array(first, pa.int64())) for k in ("study", "n_annots")]
            yield pa.RecordBatch.from_arrays([*keys, pa.array(factors, pa.list_(pa.float64()))], names=["study", "n_annots", "factor"])

    rows = assembled.select("study", F.size("annots").alias("n_annots"), "ld")
    factors = rows.mapInArrow(reduce_rows, "study string, n_annots int, factor array<double>")
    ratios = factors.groupBy("study").applyInPandas(_condition, "study string, n_annots int, condition_number double")
    return ratios.withColumn("flagged", F.col("condition_number") > F.lit(1e5))


def _condition(pdf: pd.DataFrame) -> pd.DataFrame:
    n, ratio = int(pdf["n_annots"].iloc[0]), None
    if n:
        values = np.linalg.svd(np.concatenate([np.reshape(f, (-1, n)) for f in pdf["factor"]]), compute_uv=False)
        if len(values) == n and values[-1] > 8 * n * np.finfo(float).eps * values[0]:
            ratio = values[0] / values[-1]
    return pd.DataFrame({"study": [pdf["study"].iloc[0]], "n_annots": [n], "condition_number": pd.Series([ratio], dtype=float)})
