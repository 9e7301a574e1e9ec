"""LD score regression with one annotation: free, fixed and two-step intercepts.

Model: ``E[chi^2] = a + h2 * x`` with ``x = N * l / M``. Each fit is a weighted
least-squares line; the weights ``w(h, a) = 1 / (max(w_ld, 1) * (max(a, 0.001)
+ clip(h, 0, 1) * x)^2)`` come from the previous fit (fit 0 is
``h0 = (mean(y) - 1) / mean(x)`` and ``a0 = 1``, or the fixed intercept).

Every fit is one pass of five weighted sums grouped by study (and by block
for the last fit); per-study estimates are joined back to the rows for the
next pass. SNP rows never leave the executors: the last fit's block sums give
the full estimate (their total) and every leave-one-block-out estimate
(total minus block) in closed form, and the jackknife standard error is
``sqrt((B - 1) * var_pop)`` over blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.session import materialize

N_FITS = 3
A_FLOOR = 0.001
DEFAULT_TWO_STEP = 30.0
# Per-study tables (one small row per study) are broadcast up to this many studies.
BROADCAST_MAX_STUDIES = 1_000_000

SUMS = ["s1", "sx", "sy", "sxx", "sxy"]


def regression_weight(h: Column, a: Column, x: Column, w_ld: Column) -> Column:
    """``1 / (max(w_ld, 1) * (max(a, 0.001) + clip(h, 0, 1) * x)^2)``; null when h or a is null."""
    scale = F.greatest(a, F.lit(A_FLOOR)) + F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)) * x
    w = F.lit(1.0) / (F.greatest(w_ld, F.lit(1.0)) * scale * scale)
    return F.when(h.isNull() | a.isNull() | F.isnan(h) | F.isnan(a), F.lit(None).cast("double")).otherwise(w)


@dataclass
class Design:
    """Regression rows ``study, SNP, block, x, y, w_ld`` and how to join per-study tables to them."""

    rows: DataFrame
    broadcast_ok: bool = True

    def with_study(self, per_study: DataFrame) -> DataFrame:
        side = F.broadcast(per_study) if self.broadcast_ok else per_study
        return self.rows.join(side, "study", "inner")


def make_design(blocked: DataFrame, store: bool = True) -> Design:
    """``blocked`` has ``study, SNP, block, Z, N, w_ld`` and the single score ``l`` with its ``M``."""
    rows = blocked.select(
        "study",
        "SNP",
        "block",
        (F.col("N") * F.col("l") / F.col("M")).alias("x"),
        (F.col("Z") * F.col("Z")).alias("y"),
        "w_ld",
    )
    if store:
        rows = materialize(rows, "design")
    n_studies = rows.select("study").distinct().count() if store else 0
    return Design(rows, n_studies <= BROADCAST_MAX_STUDIES)


def _selected(sel: Column | None, value: Column) -> Column:
    return value if sel is None else F.when(sel, value)


def start_estimates(design: Design, sel: Column | None, a: Column | None = None) -> DataFrame:
    """Fit 0: ``h0 = (mean(y) - 1) / mean(x)`` over the selected rows, ``a0 = 1`` or the fixed value."""
    agg = design.rows.groupBy("study").agg(
        F.avg(_selected(sel, F.col("y"))).alias("_my"), F.avg(_selected(sel, F.col("x"))).alias("_mx")
    )
    h0 = F.try_divide(F.col("_my") - F.lit(1.0), F.col("_mx"))
    return agg.select("study", h0.alias("h"), (a if a is not None else F.lit(1.0)).alias("a"))


def weighted_sums(design: Design, est: DataFrame, by: list[str], sel: Column | None) -> DataFrame:
    """The five weighted sums under ``w(est.h, est.a)``, grouped by ``by``; unselected rows weigh 0."""
    joined = design.with_study(est.select("study", F.col("h").alias("_h"), F.col("a").alias("_a")))
    w = regression_weight(F.col("_h"), F.col("_a"), F.col("x"), F.col("w_ld"))
    w = w if sel is None else F.when(sel, w).otherwise(F.lit(0.0))
    x, y = F.col("x"), F.col("y")
    return joined.groupBy(*by).agg(
        F.sum(w).alias("s1"),
        F.sum(w * x).alias("sx"),
        F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"),
        F.sum(w * x * y).alias("sxy"),
        F.max("_a").alias("_a"),
    )


def solve_free(s1: Column, sx: Column, sy: Column, sxx: Column, sxy: Column) -> tuple[Column, Column]:
    """Slope and intercept; null if x doesn't vary, where the determinant is only rounding error."""
    spread = s1 * sxx - sx * sx
    h = F.when(spread > F.lit(1e-10) * s1 * sxx, F.try_divide(s1 * sxy - sx * sy, spread))
    a = F.try_divide(sy - h * sx, s1)
    return h, a


def solve_fixed(a: Column, sx: Column, sxx: Column, sxy: Column) -> Column:
    return F.try_divide(sxy - a * sx, sxx)


def _estimate(sums: DataFrame, fixed: bool) -> DataFrame:
    if fixed:
        h = solve_fixed(F.col("_a"), F.col("sx"), F.col("sxx"), F.col("sxy"))
        return sums.select("study", h.alias("h"), F.col("_a").alias("a"))
    h, a = solve_free(*[F.col(c) for c in SUMS])
    return sums.select("study", h.alias("h"), a.alias("a"))


def iterate(design: Design, start: DataFrame, fixed: bool, sel: Column | None, n_fits: int = N_FITS):
    """Fits 1..n-1 from ``start``; returns the estimates that weight fit n, and fit n's block sums.

    The chain stays one lazy plan: each fit reads the stored design once and
    the previous fit's per-study estimates (broadcast), so Spark runs it as a
    short sequence of small stages in a single job.
    """
    est = start
    for _ in range(n_fits - 1):
        est = _estimate(weighted_sums(design, est, ["study"], sel), fixed)
    blocks = weighted_sums(design, est, ["study", "block"], sel)
    return est, with_totals(blocks)


def with_totals(blocks: DataFrame) -> DataFrame:
    """Adds the study totals ``t_<sum>`` and ``n_blocks`` to each block row (a window over at most B rows)."""
    w = Window.partitionBy("study")
    return blocks.select(
        "*",
        *[F.sum(c).over(w).alias(f"t_{c}") for c in SUMS],
        F.count(F.lit(1)).over(w).alias("n_blocks"),
    )


def _minus(c: str) -> Column:
    return F.col(f"t_{c}") - F.coalesce(F.col(c), F.lit(0.0))


def jackknife_se(values: Column, n_blocks: Column) -> Column:
    """Null unless every leave-one-block-out refit has a value."""
    return F.when(F.count(values) == F.count(F.lit(1)), F.sqrt((n_blocks - F.lit(1)) * F.var_pop(values)))


def free_deletes(blocks: DataFrame) -> DataFrame:
    """Per (study, block): the full free-intercept fit and the one without the block, from sums with totals."""
    h, a = solve_free(*[F.col(f"t_{c}") for c in SUMS])
    hd, ad = solve_free(*[_minus(c) for c in SUMS])
    return blocks.select(
        "study", "block", "n_blocks", h.alias("h2"), a.alias("intercept"), hd.alias("h2_delete"), ad.alias("intercept_delete")
    )


def fit_free(design: Design, sel: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Free-intercept fit. Returns ``(jackknife, last_weights_estimates)``.

    ``jackknife`` has one row per (study, block): the full fit's ``h2`` and
    ``intercept`` and that block's ``h2_delete`` and ``intercept_delete``.
    """
    w_est, blocks = iterate(design, start_estimates(design, sel), fixed=False, sel=sel)
    return free_deletes(blocks), w_est


def fit_fixed(design: Design, intercept: Column) -> tuple[DataFrame, DataFrame]:
    """Fixed-intercept fit; the slope is ``sum(w x (y - a)) / sum(w x^2)``."""
    w_est, blocks = iterate(design, start_estimates(design, None, intercept), fixed=True, sel=None)
    a = F.col("_a")
    h = solve_fixed(a, F.col("t_sx"), F.col("t_sxx"), F.col("t_sxy"))
    hd = solve_fixed(a, _minus("sx"), _minus("sxx"), _minus("sxy"))
    jk = blocks.select(
        "study", "block", "n_blocks", h.alias("h2"), a.alias("intercept"), hd.alias("h2_delete"), a.alias("intercept_delete")
    )
    return jk, w_est


def fit_two_step(design: Design, cutoff: float = DEFAULT_TWO_STEP) -> DataFrame:
    """Intercept from rows with ``y < cutoff``, then the slope from all rows with that intercept.

    Both steps share the block assignment. Each block's step-2 delete value
    uses step 1's delete intercept, so the intercept's uncertainty reaches the
    h2 standard error.
    """
    sel = F.col("y") < F.lit(float(cutoff))
    jk1, _ = fit_free(design, sel)
    a1 = jk1.groupBy("study").agg(F.max("intercept").alias("a"))
    start2 = start_estimates(design, None).drop("a").join(a1, "study", "inner")
    _, blocks2 = iterate(design, start2, fixed=True, sel=None)
    joined = blocks2.join(jk1.select("study", "block", "intercept", "intercept_delete"), ["study", "block"], "left")
    h = solve_fixed(F.col("_a"), F.col("t_sx"), F.col("t_sxx"), F.col("t_sxy"))
    hd = solve_fixed(F.col("intercept_delete"), _minus("sx"), _minus("sxx"), _minus("sxy"))
    return joined.select(
        "study", "block", "n_blocks", h.alias("h2"), F.col("_a").alias("intercept"), hd.alias("h2_delete"), "intercept_delete"
    )


def summarize(jk: DataFrame, fixed: bool) -> DataFrame:
    """``study, h2, h2_se, intercept, intercept_se`` from the per-block jackknife rows."""
    out = jk.groupBy("study").agg(
        F.max("h2").alias("h2"),
        jackknife_se(F.col("h2_delete"), F.max("n_blocks")).alias("h2_se"),
        F.max("intercept").alias("intercept"),
        jackknife_se(F.col("intercept_delete"), F.max("n_blocks")).alias("intercept_se"),
    )
    intercept_se = F.lit(None).cast("double") if fixed else F.col("intercept_se")
    return out.select("study", "h2", "h2_se", "intercept", intercept_se.alias("intercept_se"))


def final_weights(design: Design, w_est: DataFrame) -> DataFrame:
    """Per (study, SNP): the weight used by the last fit."""
    joined = design.with_study(w_est.select("study", F.col("h").alias("_h"), F.col("a").alias("_a")))
    w = regression_weight(F.col("_h"), F.col("_a"), F.col("x"), F.col("w_ld"))
    return joined.select("study", "SNP", w.alias("weight"))
