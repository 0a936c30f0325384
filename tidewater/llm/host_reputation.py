"""Filter web pages by written rules and by what is known of their hosts.

Some pages are labelled good or bad. A host's share of bad pages is not read off its few labelled
pages alone: it is shrunk towards that of its registered domain, which in turn is shrunk towards that
of its public suffix, and that towards all pages. Each step is a beta prior for binomial counts. How
strong it is follows from the data (empirical Bayes): the more the hosts of a domain differ beyond
chance, the less a host borrows from its neighbours. A host is blocked only if its posterior leaves
little doubt that most of its pages are bad.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import shared_folder

# (verdict, host and path); a rule holds for subdomains and for all paths that begin with its own
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))

# second-level names under which countries register domains, as in .co.uk
REGISTRY_NAMES = "ac co com edu gob gov gouv ltd mil ne net nom or org sch".split()

LEVELS = ("host", "domain", "suffix")  # from the narrowest on
SALTS = 16


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without it."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null. Rules are a short list, not a table."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        there = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        fits.append(F.when(there, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _suffix_and_domain(host: Column) -> tuple[Column, Column]:
    """The public suffix and, one name longer, the registered domain. An address made of digits is both."""
    name = F.regexp_replace(host, r"^.*@|:\d*$|\.$", "")
    labels = F.split(name, r"\.")
    country = (F.size(labels) > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, F.size(labels) - 2).isin(REGISTRY_NAMES)
    one, two, three = (F.substring_index(name, ".", -n) for n in (1, 2, 3))
    number = name.rlike(r"^[\d.]+$|^\[")
    return F.when(number, name).when(country, two).otherwise(one), F.when(number, name).when(country, three).otherwise(two)


def _beta_above(limit: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """P(X > limit) for X ~ Beta(a, b), by the continued fraction of the incomplete beta function."""
    swap = limit < (a + 1) / (a + b + 2)
    x = np.where(swap, limit, 1 - limit)
    p, q = np.where(swap, a, b), np.where(swap, b, a)
    tiny = 1e-300
    c, d = np.ones_like(p), 1 - (p + q) * x / (p + 1)
    d = 1 / np.where(np.abs(d) < tiny, tiny, d)
    total = d.copy()
    for m in range(1, 20_000):
        for term in (m * (q - m) * x / ((p + 2 * m - 1) * (p + 2 * m)), -(p + m) * (p + q + m) * x / ((p + 2 * m) * (p + 2 * m + 1))):
            d = 1 + term * d
            d = 1 / np.where(np.abs(d) < tiny, tiny, d)
            c = 1 + term / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            total *= c * d
        if np.all(np.abs(c * d - 1) < 1e-12):
            break
    part = np.exp(p * np.log(x) + q * np.log1p(-x) + _log_gamma(p + q) - _log_gamma(p) - _log_gamma(q)) * total / p
    return np.where(swap, 1 - part, part)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, from x + 8 down."""
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return series - np.log(np.multiply.reduce([x + k for k in range(8)]))


def _strength(groups: DataFrame) -> float:
    """How many pages the prior of a level counts for, by moments.

    ``groups`` holds for each group its labelled pages n, bad ones and the share of bad ones around it,
    ``near``. Groups that differ no more than chance allows get a strong prior.
    """
    varied = "near * (1 - near)"
    row = groups.where("n > 0").agg(
        F.expr(f"sum(n * pow(bad / n - near, 2) - {varied})").alias("beyond_chance"), F.expr(f"sum((n - 1) * {varied})").alias("room")).first()
    alike = row.beyond_chance / row.room if row.room else 0.0
    alike = min(max(alike, 1e-4), 0.5)
    return 1 / alike - 1


def host_reputations(hosts: DataFrame, max_bad: float) -> DataFrame:
    """``host``, ``n``, ``bad``, ``expected_bad`` and ``doubtful`` of every row of (host, n, bad).

    ``expected_bad`` is the posterior mean of the host's share of bad pages, ``doubtful`` the probability
    that this share is over ``max_bad``. What a group itself adds to the counts around it is taken out
    before they serve as its prior, so no page counts twice.
    """
    suffix, domain = _suffix_and_domain(F.col("host"))
    levels = [hosts.select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad")]
    for i in (1, 2):
        levels.append(levels[-1].groupBy(*LEVELS[i:]).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")))
    all_n, all_bad = levels[-1].agg(F.sum("n"), F.sum("bad")).first()
    overall = (all_bad + 1) / (all_n + 2) if all_n else 0.5

    # from suffixes to hosts: the prior mean of a group from the level above it, without its own pages
    above = levels[2].withColumns({"near": F.lit(overall), "prior": F.lit(overall)})
    strength = _strength(above)
    for i in (1, 0):
        up = above.select(LEVELS[i + 1], F.col("n").alias("up_n"), F.col("bad").alias("up_bad"), F.col("prior").alias("up_prior"))
        prior = (F.col("up_prior") * strength + F.col("up_bad") - F.col("bad")) / (strength + F.col("up_n") - F.col("n"))
        above = levels[i].join(up, LEVELS[i + 1]).withColumn("prior", prior).withColumn("near", F.col("prior")).drop("up_n", "up_bad", "up_prior")
        strength = _strength(above)

    @F.pandas_udf("double")
    def surely_over(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(_beta_above(max_bad, a.to_numpy(), b.to_numpy()))

    bad, good = F.col("prior") * strength + F.col("bad"), (1 - F.col("prior")) * strength + F.col("n") - F.col("bad")
    return above.select("host", "n", "bad", (bad / (bad + good)).alias("expected_bad"), surely_over(bad, good).alias("doubtful"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, columns: list[str], url: str = "url", rules: tuple[tuple[str, str], ...] = RULES,
                max_bad: float = 0.5, certainty: float = 0.95) -> DataFrame:
    """``row`` (the given columns), ``host``, ``path``, ``rule``, ``verdict``, ``expected_bad`` and ``doubtful`` of every page.

    ``outcomes`` holds the urls of labelled pages, a url once for each label, and ``bad``, 0 or 1; other
    labels count for nothing. The longest rule that fits decides. Other pages are blocked if their host's
    share of bad pages is over ``max_bad`` with a probability of ``certainty``. A null url or one without
    ``://`` has an empty host, which is judged like any other; hosts without a label follow their domain.
    """
    judged = pages.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row"), F.col(f"`{url}`").alias("url"))
    judged = judged.select("row", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    labelled = outcomes.where("bad IN (0, 1)").select(host_of(F.col("url")).alias("host"), F.lit(1).alias("n"), F.col("bad").cast("int").alias("bad"))
    shared_folder(pages.sparkSession)
    counts = judged.select("host", F.lit(0).alias("n"), F.lit(0).alias("bad")).union(labelled).groupBy("host").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).checkpoint()
    # a host may hold a third of all pages: its reputation is copied, and its pages are dealt over the copies
    known = host_reputations(counts, max_bad).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = judged.withColumn("salt", F.pmod(F.xxhash64("path"), F.lit(SALTS)).cast("int"))
    found = dealt.join(known, ["host", "salt"]).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("doubtful") >= certainty, "block").otherwise("allow")
    return found.select("row", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", own).alias("verdict"), "expected_bad", "doubtful")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the url of every page; pages made from documents of bad quality or toxic ones are bad.

    The number that ends a page's path is the id of the document on it.
    """
    pages, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("pages", "labels"))
    document = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    numbered = pages.select("url", F.when(document != "", document.cast("long")).alias("doc_id"))
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality").isNotNull() | F.col("toxic").isNotNull(), 0)
    outcomes = numbered.join(labels, "doc_id").select("url", bad.alias("bad"))
    return filter_urls(pages, outcomes, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict", "expected_bad")
