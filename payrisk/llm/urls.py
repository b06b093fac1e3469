"""Judge web pages by their addresses: listed rules first, then the host's reputation.

Empirical-Bayes reputation: pages with a known outcome are counted by host. Each
host's share of bad pages is shrunk towards its registered domain's, the
domain's towards its suffix's and the suffix's towards the overall share,
through beta priors whose strength is fitted to the spread found at that level.
A page is blocked when the host's share of bad pages is above a limit even at
the lower bound of its posterior.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.common import table
from payrisk.plans.materialize import materialize

#: (verdict, host, path): covers the host, its subdomains and all paths that begin so.
RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]

#: Under a country's suffix, domains of these kinds are registered one label further down (as in co.uk).
REGISTRY_LABELS = ["ac", "co", "com", "edu", "go", "gob", "gouv", "gov", "ltd", "me", "mil", "ne", "net",
                   "nom", "or", "org", "plc", "sch"]

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """What follows the first ``://``, up to a slash, ? or #; A-Z lower-cased. Else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: str = "url") -> Column:
    """What follows the host, up to ? or #. Empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _first_rule(rules: list[tuple[str, str, str]], value) -> Column:
    """``value(rule)`` of the longest rule that covers columns host and path, or null."""
    longest = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    covered = [((F.col("host") == r[1]) | F.col("host").endswith("." + r[1]))
               & F.col("path").startswith(r[2]) for r in longest]
    return F.coalesce(*[F.when(fits, F.lit(value(r))) for fits, r in zip(covered, longest)],
                      F.lit(None).cast("string"))


def _shrunk(counts: DataFrame, mean: str) -> DataFrame:
    """Add the posterior ``good`` and ``bad`` of each row's n and k under a beta prior around ``mean``.

    The prior's strength comes from how much more the rows differ than chance
    alone would have it (method of moments); one row of sums reaches the driver.
    """
    m = F.col(mean)
    chance = F.col("n") * m * (1 - m)
    spread = counts.where("n > 1").agg(
        F.sum(F.pow(F.col("k") - F.col("n") * m, 2) - chance).alias("extra"),
        F.sum(chance * (F.col("n") - 1)).alias("scale")).first()
    alike = min(max((spread.extra or 0.0) / (spread.scale or 1.0), 1e-4), 0.999)
    strength = 1 / alike - 1
    return (counts.withColumn("bad", F.col("k") + m * strength)
                  .withColumn("good", F.col("n") - F.col("k") + (1 - m) * strength))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per host of ``pages``: host, labelled, and the posterior's bad and good counts.

    ``outcomes`` has columns url and is_bad for the labelled pages; rows with a
    null is_bad say nothing. Hosts without labelled pages take after their
    domain or suffix.
    """
    known = (outcomes.where(F.col("is_bad").isNotNull())
                     .select(url_host().alias("host"), F.lit(1).alias("n"),
                             F.col("is_bad").cast("long").alias("k")))
    labels = F.split("host", r"\.")
    last = lambda n: F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(n)), n), ".")
    two = last(2).rlike(rf"^({'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$")
    hosts = materialize(
        pages.select(url_host().alias("host"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("k"))
             .unionByName(known)
             .groupBy("host").agg(F.sum("n").alias("n"), F.sum("k").alias("k"))
             .withColumn("domain", F.when(two, last(3)).otherwise(last(2)))
             .withColumn("suffix", F.when(two, last(2)).otherwise(last(1))), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("k").alias("k")).first()
    overall = ((total.k or 0) + 0.5) / ((total.n or 0) + 1)
    share = F.col("bad") / (F.col("bad") + F.col("good"))
    sums = (F.sum("n").alias("n"), F.sum("k").alias("k"))
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("mean", F.lit(overall)), "mean") \
        .select("suffix", share.alias("mean"))
    domains = _shrunk(hosts.groupBy("suffix", "domain").agg(*sums).join(suffixes, "suffix"), "mean") \
        .select("domain", share.alias("mean"))
    return _shrunk(hosts.join(domains, "domain"), "mean") \
        .select("host", F.col("n").alias("labelled"), "bad", "good")


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[tuple[str, str, str]] = RULES,
               max_bad_share: float = 0.5, deviations: float = 1.64) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, bad_share, bad_share_low.

    The longest rule that covers a page decides. Other pages are blocked when
    the lower bound of the host's share of bad pages, ``deviations`` standard
    deviations below its mean, is over ``max_bad_share``. A null url, or one
    without ``://``, has an empty host, judged like any other. Repeated pages
    give repeated rows and an empty table none. Other columns are ignored.
    """
    judged = (pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
                   .withColumn("rule", _first_rule(rules, lambda r: r[1] + r[2]))
                   .withColumn("listed", _first_rule(rules, lambda r: r[0])))
    total = F.col("bad") + F.col("good")
    mean = F.col("bad") / total
    reputation = host_reputation(pages, outcomes).select(
        "host", mean.alias("bad_share"),
        F.greatest(mean - deviations * F.sqrt(mean * (1 - mean) / (total + 1)), F.lit(0.0))
         .alias("bad_share_low"))
    verdict = F.when(F.col("bad_share_low") > max_bad_share, "block").otherwise("allow")
    return (judged.join(reputation, "host", "left")
                  .select("page_id", "host", "path", "rule",
                          F.coalesce("listed", verdict).alias("verdict"),
                          "bad_share", "bad_share_low"))


def page_outcomes(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """url and is_bad of the pages whose document is labelled.

    A page shows the document whose number its path ends with; low quality and
    toxic documents are bad.
    """
    number = F.regexp_extract(url_path(), r"/(\d{1,18})(?:\.html|/)?$", 1)
    shown = pages.select("url", F.when(number != "", number).cast("long").alias("doc_id"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return shown.join(labels.select("doc_id", bad.alias("is_bad")), "doc_id").select("url", "is_bad")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by the listed rules and its host's reputation."""
    pages = table(spark, sf_dir, "pages")
    return judge_urls(pages, page_outcomes(pages, table(spark, sf_dir, "labels")))
