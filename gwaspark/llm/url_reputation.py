"""URL filter: explicit rules first, then an Empirical-Bayes reputation of the host.

Labelled pages give each host a count of good and of all outcomes. A host with few
labels says little by itself, so its share is shrunk towards its registered domain,
the domain's towards its suffix and the suffix's towards all pages. At each level the
prior is a beta distribution whose strength comes from how much the groups really
differ (beta-binomial method of moments). A host is blocked only when even the upper
posterior bound of its good share is below the accepted share.

Everything is DataFrame work: outcomes are summed per host before any join, so a host
that holds a third of all pages costs one row, and urls meet the host table in an
equi-join that Spark can broadcast or split.

Edge cases: a null url, or one without ``://``, has an empty host and path, fits no
rule and is judged like any other host. A host without labels gets its domain's share,
with wide bounds. Without any outcome every url that no rule blocks is allowed. Extra input columns are
kept, except those named like an output column, which are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gwaspark.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
OUTPUT = ("host", "path", "rule", "verdict", "good_share", "upper_bound")


def host_of(url: Column) -> Column:
    """The lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def registered_domain(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def suffix_of(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def rule_fits(rule: str, host: Column, path: Column) -> Column:
    """Whether a rule such as ``example.org/fr/`` covers this host, or a subdomain, and path."""
    name, slash, rest = rule.partition("/")
    return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


def _shrunk(groups: DataFrame, prior: Column, key: str) -> DataFrame:
    """Posterior mean of each group, given its prior mean; adds ``mean_<key>`` and ``strength_<key>``.

    The strength is the method-of-moments estimate over all groups of the level; it is
    kept between 1 and 1000, so that equal groups don't make it infinite.
    """
    rows = groups.withColumn("_prior", prior)
    spread = F.sum(F.col("n") * F.pow(F.try_divide("good", "n") - F.col("_prior"), 2))
    noise = F.sum(F.col("_prior") * (1 - F.col("_prior")))
    level = rows.where(F.col("n") > 0).agg(
        spread.alias("spread"),
        noise.alias("noise"),
        F.sum((F.col("n") - 1) * F.col("_prior") * (1 - F.col("_prior"))).alias("room"),
    ).select(
        F.least(
            F.greatest(F.coalesce(F.try_divide("room", F.greatest(F.col("spread") - F.col("noise"), F.lit(0.0))), F.lit(1000.0)), F.lit(1.0)),
            F.lit(1000.0),
        ).alias(f"strength_{key}")
    )
    posterior = (F.col("good") + F.col(f"strength_{key}") * F.col("_prior")) / (F.col("n") + F.col(f"strength_{key}"))
    return rows.join(F.broadcast(level)).withColumn(f"mean_{key}", posterior).drop("_prior")


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """One row per host with its shrunken good share and posterior bounds.

    ``outcomes`` has ``url`` and ``good`` (0, 1, or null for a page without a label). Columns: ``host``,
    ``n``, ``good``, ``good_share``, ``lower_bound``, ``upper_bound``. The bounds are
    ``z`` posterior standard deviations from the mean of the host's beta posterior.
    """
    hosts = (
        outcomes.groupBy(host_of(F.col("url")).alias("host"))
        .agg(F.coalesce(F.sum(F.col("good").cast("double")), F.lit(0.0)).alias("good"), F.count("good").alias("n"))
        .withColumn("domain", registered_domain(F.col("host")))
        .withColumn("suffix", suffix_of(F.col("host")))
    )
    hosts = materialize(hosts, "host-outcomes")
    total = hosts.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("overall"))
    sums = (F.sum("good").alias("good"), F.sum("n").alias("n"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).join(F.broadcast(total)), F.col("overall"), "suffix")
    domains = _shrunk(
        hosts.groupBy("domain", "suffix").agg(*sums).join(suffixes.select("suffix", "mean_suffix"), "suffix"),
        F.col("mean_suffix"),
        "domain",
    )
    shrunk = _shrunk(hosts.join(domains.select("domain", "mean_domain"), "domain"), F.col("mean_domain"), "host")
    weight = F.col("n") + F.col("strength_host")
    deviation = F.sqrt(F.col("mean_host") * (1 - F.col("mean_host")) / (weight + 1))
    return shrunk.select(
        "host",
        "n",
        "good",
        F.col("mean_host").alias("good_share"),
        F.greatest(F.col("mean_host") - z * deviation, F.lit(0.0)).alias("lower_bound"),
        F.least(F.col("mean_host") + z * deviation, F.lit(1.0)).alias("upper_bound"),
    )


def judge_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    least_share: float = 0.5,
    z: float = 1.645,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``good_share`` and ``upper_bound`` to ``pages``.

    ``rules`` holds pairs such as ``("block", "example.com/de/")``; the longest that fits
    decides. Otherwise the verdict is ``block`` if the host's upper bound is below
    ``least_share``, else ``allow``.
    """
    host, path = F.col("host"), F.col("path")
    longest_first = sorted(rules, key=lambda r: (-len(r[1]), r[1]))
    rule = F.coalesce(*(F.when(rule_fits(text, host, path), F.lit(text)) for _, text in longest_first), F.lit(None).cast("string"))
    action = reduce(lambda out, r: out.when(F.col("rule") == r[1], F.lit(r[0])), longest_first, F.when(F.lit(False), F.lit(None)))
    known = outcomes.select("url", "good").unionAll(pages.select("url", F.lit(None).cast("int")))
    reputation = materialize(host_reputation(known, z), "host-reputation")
    judged = pages.drop(*OUTPUT).withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
    return (
        judged.join(reputation.select("host", "good_share", "upper_bound"), "host", "left")
        .withColumn("rule", rule)
        .withColumn("verdict", F.coalesce(action, F.when(F.col("upper_bound") < least_share, F.lit("block")), F.lit("allow")))
    )


def outcomes_by_title(pages: DataFrame, documents: DataFrame, labels: DataFrame, characters: int = 50) -> DataFrame:
    """Label pages through the labelled documents that start with the page's title.

    Returns ``url`` and ``good`` for each page whose title opens at least one labelled
    document; good is 1 if at least half of those documents have quality 1. Of longer
    titles the first ``characters`` count; shorter ones are compared over their own length.
    """
    squeeze = lambda text: F.substring(F.trim(F.regexp_replace(text, r"\s+", " ")), 1, characters)
    title = F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title", 1)
    for entity, character in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        title = F.replace(title, F.lit(entity), F.lit(character))
    titles = materialize(pages.select("url", squeeze(title).alias("opening")).where("opening <> ''"), "page-titles")
    lengths = titles.select(F.length("opening").alias("length")).distinct()
    sums = lambda good, n: (F.sum(good).alias("good"), F.sum(n).alias("n"))
    starts = (
        documents.select("doc_id", squeeze(F.regexp_extract("text", rf"^(?:\s*\S){{0,{characters}}}", 0)).alias("start"))
        .join(labels.where(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id")
        .groupBy("start")
        .agg(*sums("quality", F.lit(1)))
    )
    openings = (
        starts.join(F.broadcast(lengths), F.length("start") >= F.col("length"))
        .groupBy(F.expr("substring(start, 1, length)").alias("opening"))
        .agg(*sums("good", "n"))
        .select("opening", (F.col("good") / F.col("n") >= 0.5).cast("int").alias("good"))
    )
    return titles.join(materialize(openings, "labelled-openings"), "opening").select("url", "good")
