"""Rules, host names and reputations, on made-up urls."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import host_reputation as R


def test_longest_rule_decides(spark):
    urls = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/?a=/x": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://m.example.com/en": ("m.example.com", "/en", "com/", "allow"),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://a.net/fr/#b": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.net?u=http://b.com/": ("a.net", "", None, "allow"),
        "go http://a\n.net/es/\nb?": ("a\n.net", "/es/\nb", "net/es/", "block"),
        "http://com": ("com", "", None, "allow"),
        "http://ÉCOLE.com/": ("École.com", "/", "com/", "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "x") for u in [*urls, None]], "url string, host string")  # a column named like a result
    none = spark.createDataFrame([], "url string, bad int")
    found = R.filter_urls(pages, none, ["url", "host"]).collect()
    assert len(found) == len(urls) + 1
    assert {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls and {r.row.host for r in found} == {"x"}
    assert R.filter_urls(pages.limit(0), none, ["url"]).count() == 0


def test_registered_domains(spark):
    hosts = {"a.b.example.com": ("com", "example.com"), "example.com": ("com", "example.com"), "x.shop.co.uk:80": ("co.uk", "shop.co.uk"),
             "co.uk": ("uk", "co.uk"), "com": ("com", "com"), "10.0.0.1": ("10.0.0.1", "10.0.0.1"), "": ("", ""), "me@a.b.de.": ("de", "b.de")}
    frame = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r[0]: (r[1], r[2]) for r in frame.select("host", *R._suffix_and_domain(F.col("host"))).collect()} == hosts


def test_beta_tail_equals_binomial_sums():
    a, b = np.meshgrid([1, 2, 7, 40, 600], [1, 3, 9, 50, 900])
    for limit in (0.02, 0.3, 0.5, 0.97):
        for x, y, found in zip(a.ravel().tolist(), b.ravel().tolist(), R._beta_above(limit, a.ravel().astype(float), b.ravel().astype(float))):
            n = x + y - 1  # P(Beta(x, y) > p) = P(Binomial(n, p) < x)
            exact = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(limit) + (n - k) * math.log1p(-limit)) for k in range(x))
            assert abs(found - exact) < 1e-9


def test_bad_hosts_are_blocked_and_chance_is_not_held_against_good_ones(spark):
    """Pages of one domain are bad on most hosts; elsewhere one page in ten is."""
    draw = random.Random(2)
    pages, outcomes = [], []
    for h in range(300):
        domain = "junk.org" if h % 10 == 0 else f"site{h % 40}.org"
        rate, n = (0.95 if domain == "junk.org" else 0.1), draw.choice([0, 1, 2, 40])
        urls = [f"http://h{h}.{domain}/{i}" for i in range(n + 3)]
        pages += [(u, rate > 0.5) for u in urls]
        outcomes += [(u, int(draw.random() < rate)) for u in urls[:n]] + [(urls[0], None), (urls[0], 7)]
    found = R.filter_urls(spark.createDataFrame(pages, "url string, truth boolean"), spark.createDataFrame(outcomes, "url string, bad int"), ["truth"])
    counts = {(r.truth, r.verdict): r["count"] for r in found.groupBy("row.truth", "verdict").count().collect()}
    assert counts == {(True, "block"): sum(p[1] for p in pages), (False, "allow"): sum(not p[1] for p in pages)}
