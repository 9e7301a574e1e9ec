"""Orient association rows to the variant lookup's alleles, so that studies can be combined.

A study may report a variant with its alleles exchanged, on the other strand, or both.
The lookup is spread into every form in which its variants may be reported; each row then
meets its form in one equality join, which can't multiply rows. Forms that stand for
several variants or orientations, such as A/T and C/G pairs, can't be told apart, so rows
in such a form are set aside, as are rows in no known form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gwaspark.operators.alleles import LETTERS, complement
from gwaspark.operators.lookup import sized_for_broadcast

KEY = ["study_id", "chrom", "pos", "ref", "alt"]
#: Of repeated rows the one with the most samples stays, then the one with the smallest of these values.
PREFERENCE = ["eaf", "se", "n_cases", "beta", "pval", "alignment"]


def reported_forms(variant_index: DataFrame) -> DataFrame:
    """Each way to report a variant: ``chrom, pos, ref, alt``, how many variants and orientations it fits, and one of them."""
    pair = [F.upper("ref_allele").alias("to_ref"), F.upper("alt_allele").alias("to_alt")]
    known = variant_index.select(F.col("chr_id").alias("chrom"), F.col("position").alias("pos"), *pair).dropna().distinct()
    ref, alt = F.col("to_ref"), F.col("to_alt")
    form = lambda a, b, name: F.struct(a.alias("ref"), b.alias("alt"), F.lit(name).alias("alignment"))
    plain = F.array(form(ref, alt, "same"), form(alt, ref, "swapped"))
    turned = F.array(form(complement(ref), complement(alt), "strand"), form(complement(alt), complement(ref), "strand_swapped"))
    forms = F.when(ref.isin(LETTERS) & alt.isin(LETTERS), F.concat(plain, turned)).otherwise(plain)
    each = known.select("chrom", "pos", "to_ref", "to_alt", F.explode(forms).alias("form")).select("*", "form.*").drop("form")
    first = [F.first(c).alias(c) for c in ("to_ref", "to_alt", "alignment")]
    return each.groupBy("chrom", "pos", "ref", "alt").agg(F.count("*").alias("fits"), *first)


def match_forms(gwas: DataFrame, variant_index: DataFrame) -> DataFrame:
    """``gwas`` with upper-cased alleles and what ``reported_forms`` says of them; ``fits`` is 0 for unknown forms."""
    rows = gwas.withColumns({"ref": F.upper("ref"), "alt": F.upper("alt")})
    forms = sized_for_broadcast(reported_forms(variant_index))
    return rows.join(forms, ["chrom", "pos", "ref", "alt"], "left").withColumn("fits", F.coalesce("fits", F.lit(0)))


def harmonised(matched: DataFrame) -> DataFrame:
    """The rows that fit in one way and have a usable effect, once for each study and variant, for the lookup's alleles."""
    infinite = F.lit(float("inf"))  # NaN is larger still
    usable = (F.abs("beta") < infinite) & (F.col("se") > 0) & (F.col("se") < infinite)
    swapped = F.col("alignment").isin("swapped", "strand_swapped")
    rows = matched.where((F.col("fits") == 1) & usable).withColumns(
        {
            "ref": F.col("to_ref"),
            "alt": F.col("to_alt"),
            "beta": F.when(swapped, -F.col("beta")).otherwise(F.col("beta")),
            "eaf": F.when(swapped, 1 - F.col("eaf")).otherwise(F.col("eaf")),
        }
    )
    # The bitwise complement turns the order of whole numbers round; missing values come last.
    order = [F.isnull("n_total").alias("no_n_total"), F.bitwise_not("n_total").alias("fewest")]
    for name in PREFERENCE:
        order += [F.isnull(name).alias(f"no_{name}"), F.col(name)]
    best = rows.groupBy(KEY).agg(F.min(F.struct(*order)).alias("best")).select(*KEY, "best.*")
    return best.select(*KEY, "beta", "se", "pval", F.bitwise_not("fewest").alias("n_total"), "n_cases", "eaf", "alignment")


def unoriented(matched: DataFrame) -> DataFrame:
    """The rows whose alleles fit in no way or in several, with the ``reason``."""
    reason = F.when(F.col("fits") == 0, "fits_no_variant").otherwise("fits_several_ways")
    return matched.where("fits <> 1").withColumn("reason", reason).drop("fits", "to_ref", "to_alt", "alignment")
