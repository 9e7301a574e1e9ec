"""SQL text fragments shared by the reference queries (DuckDB dialect).

The reference queries state in plain SQL what each job returns, over views
named like the input tables. Literals are written in exponent form so DuckDB
reads them as doubles, not decimals.
"""

from __future__ import annotations

from gwaspark.functions.normal import AS241_A, AS241_B, AS241_C, AS241_D, AS241_E, AS241_F, CHISQ1_MEDIAN


def lit(x: float) -> str:
    return f"{x:.17e}"


def pair_key(a: str, b: str) -> str:
    return (
        f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
        f"ELSE least(upper({a}), upper({b})) || '_' || greatest(upper({a}), upper({b})) END)"
    )


def variant_key(chrom: str, pos: str, a: str, b: str) -> str:
    return f"({chrom} || '_' || CAST({pos} AS VARCHAR) || '_' || {pair_key(a, b)})"


def study_id_from_path(path: str) -> str:
    return f"regexp_replace(regexp_extract({path}, '([^/]+)/*$', 1), '\\.parquet$', '')"


def _poly(coefficients: list[float], x: str) -> str:
    acc = lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = f"({acc}) * ({x}) + {lit(c)}"
    return acc


def valid_p(p: str) -> str:
    return f"({p} IS NOT NULL AND NOT isnan({p}) AND {p} > 0 AND {p} <= 1)"


def p_to_z(p: str) -> str:
    q = f"(5e-1 - {p} / 2e0)"
    r_central = f"(1.80625e-1 - {q} * {q})"
    r = f"sqrt(ln(2e0) - ln({p}))"
    central = f"{q} * ({_poly(AS241_A, r_central)}) / ({_poly(AS241_B, r_central)})"
    near = f"({_poly(AS241_C, f'{r} - 1.6e0')}) / ({_poly(AS241_D, f'{r} - 1.6e0')})"
    far = f"({_poly(AS241_E, f'{r} - 5e0')}) / ({_poly(AS241_F, f'{r} - 5e0')})"
    return (
        f"(CASE WHEN NOT {valid_p(p)} OR {p} IS NULL THEN NULL "
        f"WHEN abs({p} / 2e0 - 5e-1) <= 4.25e-1 THEN {central} "
        f"WHEN {r} <= 5e0 THEN {near} ELSE {far} END)"
    )


CHISQ_MEDIAN = lit(CHISQ1_MEDIAN)

# Allow-listed lookup: distinct (rs_id, snpid) with rs_id on the allow-list.
ALLOWED_LOOKUP_CTE = (
    "allowed AS (SELECT DISTINCT rs_id, "
    + variant_key("chr_id", "position", "ref_allele", "alt_allele")
    + " AS snpid FROM variant_lookup WHERE rs_id IN (SELECT SNP FROM hm3_snps) "
    + "AND " + variant_key("chr_id", "position", "ref_allele", "alt_allele") + " IS NOT NULL)"
)

GWAS_KEY = variant_key("g.chrom", "g.pos", "g.ref", "g.alt")

SUMSTATS_SELECT = (
    "g.study_id, l.rs_id AS SNP, g.pval AS P, g.ref AS A1, g.alt AS A2, g.n_total AS N, "
    "g.n_cases AS N_CASES, g.beta AS B, g.se AS SE, g.eaf AS EAF"
)

# Annotated rows of every study (distinct association rows joined to the allow-listed lookup).
ANNOTATED_CTE = (
    ALLOWED_LOOKUP_CTE
    + ", annotated AS (SELECT " + SUMSTATS_SELECT
    + " FROM (SELECT DISTINCT * FROM gwas_assoc) g JOIN allowed l ON " + GWAS_KEY + " = l.snpid)"
)

PREFERENCE_ORDER = (
    "N DESC NULLS LAST, A1 ASC NULLS LAST, A2 ASC NULLS LAST, EAF ASC NULLS LAST, SE ASC NULLS LAST, "
    "N_CASES ASC NULLS LAST, B ASC NULLS LAST, P ASC NULLS LAST"
)

# Valid annotated rows, deduped per (study, SNP), then munged.
DEDUPED_CTE = (
    ANNOTATED_CTE
    + ", valid AS (SELECT * FROM annotated WHERE " + valid_p("P") + " AND N IS NOT NULL AND N > 0)"
    + ", ranked AS (SELECT *, row_number() OVER (PARTITION BY study_id, SNP ORDER BY "
    + PREFERENCE_ORDER + ") AS rn FROM valid)"
    + ", deduped AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)"
    + ", munged AS (SELECT study_id, SNP, " + p_to_z("P") + " AS Z, CAST(N AS DOUBLE) AS N, A1, A2 FROM deduped)"
)
