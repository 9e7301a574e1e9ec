"""Normal-distribution functions as native Column expressions.

Spark has no normal quantile, so it is built from Wichura's rational
approximation (Algorithm AS 241, PPND16), which is accurate to about 1e-16
relative. Everything stays inside whole-stage code generation; no Python UDF.

``p_to_z`` never forms ``1 - P/2``: the tail branch uses
``r = sqrt(ln 2 - ln P)``, so P down to the smallest subnormal double
(5e-324) still gives a finite Z (38.485408).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gwaspark.functions.keys import ColumnOrName, _col

# AS 241 (PPND16) coefficients, lowest power first.
# Central region |q| <= 0.425: numerator a0..a7 and denominator b0..b7.
AS241_A = [
    3.387132872796366608,
    133.14166789178437745,
    1971.5909503065514427,
    13731.693765509461125,
    45921.953931549871457,
    67265.770927008700853,
    33430.575583588128105,
    2509.0809287301226727,
]
AS241_B = [
    1.0,
    42.313330701600911252,
    687.1870074920579083,
    5394.1960214247511077,
    21213.794301586595867,
    39307.89580009271061,
    28729.085735721942674,
    5226.495278852545561,
]
# Near tail, r = sqrt(-ln p) <= 5, evaluated at r - 1.6: c0..c7 over d0..d7.
AS241_C = [
    1.42343711074968357734,
    4.6303378461565452959,
    5.7694972214606914055,
    3.64784832476320460504,
    1.27045825245236838258,
    0.24178072517745061177,
    0.0227238449892691845833,
    7.7454501427834140764e-4,
]
AS241_D = [
    1.0,
    2.05319162663775882187,
    1.6763848301838038494,
    0.68976733498510000455,
    0.14810397642748007459,
    0.0151986665636164571966,
    5.475938084995344946e-4,
    1.05075007164441684324e-9,
]
# Far tail, r > 5, evaluated at r - 5: e0..e7 over f0..f7.
AS241_E = [
    6.6579046435011037772,
    5.4637849111641143699,
    1.7848265399172913358,
    0.29656057182850489123,
    0.026532189526576123093,
    0.0012426609473880784386,
    2.71155556874348757815e-5,
    2.01033439929228813265e-7,
]
AS241_F = [
    1.0,
    0.59983220655588793769,
    0.13692988092273580531,
    0.0148753612908506148525,
    7.868691311456132591e-4,
    1.8463183175100546818e-5,
    1.4215117583164458887e-7,
    2.04426310338993978564e-15,
]

# Genomic-control constant: the median of a 1-df chi-square.
CHISQ1_MEDIAN = 0.4549


def _horner(coefficients: list[Column], x: Column) -> Column:
    acc = coefficients[-1]
    for c in reversed(coefficients[:-1]):
        acc = acc * x + c
    return acc


def _as241(central: Column, q: Column, r: Column) -> Column:
    """AS 241 magnitude: ``q * A(v)/B(v)`` centrally, else ``C/D`` (r <= 5) or ``E/F`` at the tail.

    Each branch picks its coefficients first, so one numerator and one
    denominator polynomial are generated instead of six. Callers mask invalid
    input to null at the leaf instead of wrapping the result in a CASE, so
    Spark's common-subexpression elimination applies and the generated code
    stays small wherever the optimizer inlines it.
    """
    near = r <= F.lit(5.0)
    v = (
        F.when(central, F.lit(0.180625) - q * q)
        .when(near, r - F.lit(1.6))
        .otherwise(r - F.lit(5.0))
    )

    def coefficients(cen: list[float], nr: list[float], far: list[float]) -> list[Column]:
        return [
            F.when(central, F.lit(c)).when(near, F.lit(n)).otherwise(F.lit(f))
            for c, n, f in zip(cen, nr, far)
        ]

    num = _horner(coefficients(AS241_A, AS241_C, AS241_E), v)
    den = _horner(coefficients(AS241_B, AS241_D, AS241_F), v)
    return num / den * F.when(central, q).otherwise(F.lit(1.0))


def is_valid_p(p: ColumnOrName) -> Column:
    """P in (0, 1], not null, not NaN."""
    c = _col(p)
    return c.isNotNull() & ~F.isnan(c) & (c > F.lit(0.0)) & (c <= F.lit(1.0))


def p_to_z(p: ColumnOrName) -> Column:
    """Unsigned Z: the standard normal quantile of ``1 - P/2``; null for invalid P.

    Central branch (P >= 0.15) uses ``q = (1 - P) / 2``; the tail uses
    ``r = sqrt(ln 2 - ln P)``. Z squared is the upper 1-df chi-square quantile.
    """
    c = F.when(is_valid_p(p), _col(p))
    half = c / F.lit(2.0)
    central = F.abs(half - F.lit(0.5)) <= F.lit(0.425)
    r = F.sqrt(F.lit(math.log(2.0)) - F.log(c))
    return _as241(central, F.lit(0.5) - half, r)


def signed_z(p: ColumnOrName, beta: ColumnOrName) -> Column:
    """``p_to_z`` with the sign of the effect size; 0 for beta 0, null for null or NaN beta."""
    b = _col(beta)
    return p_to_z(p) * F.signum(F.when(~F.isnan(b), b))


def norm_ppf(p: ColumnOrName) -> Column:
    """Standard normal quantile of ``p`` in (0, 1); null outside."""
    raw = _col(p)
    c = F.when((raw > F.lit(0.0)) & (raw < F.lit(1.0)), raw)
    q = c - F.lit(0.5)
    central = F.abs(q) <= F.lit(0.425)
    r = F.sqrt(-F.log(F.least(c, F.lit(1.0) - c)))
    sign = F.when(central | (q >= F.lit(0.0)), F.lit(1.0)).otherwise(F.lit(-1.0))
    return _as241(central, q, r) * sign


def norm_pdf(x: ColumnOrName) -> Column:
    """Standard normal density; ``pow`` keeps one copy of ``x`` in the expression tree."""
    return F.exp(-F.pow(_col(x), F.lit(2.0)) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def liability_factor(pop_prev: ColumnOrName, samp_prev: ColumnOrName) -> Column:
    """Observed-to-liability scale factor ``K^2 (1-K)^2 / (P (1-P) phi(q)^2)``, ``q = Phi^-1(1-K)``.

    Null unless both prevalences lie in (0, 1). Invalid inputs are masked to
    null at the leaves, so no CASE wraps the (shared) density term.
    """
    ok = (
        (_col(pop_prev) > F.lit(0.0))
        & (_col(pop_prev) < F.lit(1.0))
        & (_col(samp_prev) > F.lit(0.0))
        & (_col(samp_prev) < F.lit(1.0))
    )
    k = F.when(ok, _col(pop_prev))
    p = F.when(ok, _col(samp_prev))
    density = norm_pdf(norm_ppf(F.lit(1.0) - k))
    return F.pow(k * (F.lit(1.0) - k), F.lit(2.0)) / (p * (F.lit(1.0) - p) * F.pow(density, F.lit(2.0)))


def two_sided_p(z: ColumnOrName) -> Column:
    """Two-sided standard normal P-value of ``z``, to full relative precision until it leaves the range of a double.

    Near zero it sums the series of the normal integral; from 3 on, where one minus the
    integral would lose digits, it evaluates the continued fraction of the tail.
    """
    x = F.abs(_col(z))
    density = F.exp(-x * x / 2) * F.lit(math.sqrt(2 / math.pi))
    series = F.aggregate(F.sequence(F.lit(121), F.lit(3), F.lit(-2)), F.lit(1.0), lambda total, k: 1 + total * x * x / k)
    fraction = F.aggregate(F.sequence(F.lit(80), F.lit(1), F.lit(-1)), x, lambda total, k: x + k / total)
    return F.when(x < 3, 1 - density * x * series).otherwise(density / fraction)


def chisq_upper_tail(q: ColumnOrName, df: ColumnOrName) -> Column:
    """Probability that a chi-square variable with ``df`` (a whole number from 1) exceeds ``q``.

    The tail is a finite sum of positive terms, each a factor ``q / (df - 2 i)`` from the next.
    They are added by their logarithms, so many degrees of freedom don't overflow.
    """
    half, n = _col(q) / 2, _col(df)
    odd = n % 2 == 1
    # Terms h^a e^-h / gamma(a + 1) for a = 0, 1, .. (even df) or 1/2, 3/2, .. (odd df), up to df/2 - 1.
    first = F.when(odd, F.log(half) / 2 - F.lit(math.log(math.pi) / 2 - math.log(2))).otherwise(F.lit(0.0)) - half
    start = F.struct(first.alias("term"), F.lit(0.0).alias("total"))
    power = F.when(odd, F.lit(0.5)).otherwise(F.lit(0.0))

    def add(state: Column, i: Column) -> Column:
        return F.struct((state.term + F.log(half) - F.log(i + power)).alias("term"), (state.total + F.exp(state.term)).alias("total"))

    steps = F.when(n >= 2 + odd.cast("int"), F.sequence(F.lit(1), F.floor(n / 2).cast("int"))).otherwise(F.array().cast("array<int>"))
    terms = F.aggregate(steps, start, add, lambda state: state.total)
    tail = F.when(odd, two_sided_p(F.sqrt(_col(q)))).otherwise(F.lit(0.0)) + terms
    return F.when(_col(q) > 0, F.least(tail, F.lit(1.0))).when(_col(q) == 0, F.lit(1.0))
