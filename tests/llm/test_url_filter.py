"""URL rules and host reputation against plain Python, on pages made up for the test."""

import random
from collections import Counter

import pytest

from ledgerlane.llm.url_filter import (BOUND, LEAST_TIE, MOST_TIE, RULES, host_reputation,
                                       judge_urls, shouting)


def _reputation(rows):
    """host to (pages, bad, share, low) by the same statistics in plain loops."""
    pages, bad = Counter(), Counter()
    for host, is_bad in rows:
        labels = host.split(".")
        country = len(labels) > 1 and labels[-2] in ("co", "org") and len(labels[-1]) == 2
        n = 2 if country else 1
        chain = ((), ".".join(labels[-n:]), ".".join(labels[-n - 1:]), host)
        for level, name in enumerate(chain):
            up = (level - 1, chain[level - 1]) if level else None
            pages[level, name, up] += is_bad is not None
            bad[level, name, up] += bool(is_bad)
    prior = {(0, ()): (bad[0, (), None] + 0.5, pages[0, (), None] + 1.0)}
    result = {}
    for level in (1, 2, 3):
        nodes = {k: ((prior[k[2]][0] - bad[k]) / (prior[k[2]][1] - pages[k])) for k in pages if k[0] == level}
        more = sum((bad[k] - pages[k] * m) ** 2 - pages[k] * m * (1 - m) for k, m in nodes.items())
        room = sum(pages[k] * (pages[k] - 1) * m * (1 - m) for k, m in nodes.items())
        strength = 1 / min(MOST_TIE, max(LEAST_TIE, more / room if room else MOST_TIE)) - 1
        for k, m in nodes.items():
            prior[k[:2]] = (bad[k] + strength * m, pages[k] + strength)
            if level == 3:
                a, n = prior[k[:2]]
                result[k[1]] = (pages[k], bad[k], a / n,
                                max(0.0, a / n - BOUND * (a / n * (1 - a / n) / (n + 1)) ** 0.5))
    return result


def test_reputation_matches_plain_loops(spark):
    draw = random.Random(3)
    rows = []
    for host, share, n in [("a.good.com", 0.02, 300), ("b.good.com", 0.05, 40), ("x.bad.com", 0.9, 60),
                           ("y.bad.com", 0.95, 30), ("new.bad.com", 1, 1), ("new.good.com", 1, 1),
                           ("shop.co.uk", 0.1, 20), ("www.shop.co.uk", 0.1, 9), ("u.good.com", None, 3)]:
        rows += [(host, None if share is None else draw.random() < share) for _ in range(n)]
    found = {r.host: r for r in host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean").repartition(4)).collect()}
    want = _reputation(rows)
    assert found.keys() == want.keys()
    for host, expected in want.items():
        r = found[host]
        assert (r.pages, r.bad, r.share, r.low) == pytest.approx(expected), host
    assert found["new.bad.com"].share > 0.6 > found["new.good.com"].share
    assert found["new.bad.com"].low > 0.5 > found["new.good.com"].low


def test_rules_and_odd_urls(spark):
    urls = {
        "http://A.Example.NET/en/1?x#y": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://www.example.com/de/?q=://z.net/": ("www.example.com", "/de/", "example.com/de/", "block"),
        "x://org/fr/\nb": ("org", "/fr/\nb", "org/fr/", "allow"),
        "http://a.net?q": ("a.net", "", None, "allow"), "a.net/x": ("", "", None, "allow"),
        None: ("", "", None, "allow"), "": ("", "", None, "allow"),
        "http://É.net/" + "p" * 300_000: ("É.net", "/" + "p" * 300_000, "net/", "block")}
    rows = [(i, u, "clash", None) for i, u in enumerate(urls)] + [(0, next(iter(urls)), "clash", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string, bad boolean")
    out = judge_urls(pages, pages)
    assert out.columns == ["page_id", "url", "bad", "host", "path", "rule", "verdict"]
    got = out.collect()
    assert len(got) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert judge_urls(pages.limit(0), pages.limit(0)).collect() == []
    assert {v for v, _ in RULES} == {"allow", "block"}


def test_pages_of_a_bad_host_are_blocked(spark):
    calm, loud = "<p>Plain words, as in a report.</p>", "<style>p{a:b}</style><b>BUY NOW!!! $$$</b>"
    hosts = {"http://good.example.com/": [calm] * 60 + [loud] * 2, "http://mall.example.com/": [loud] * 40}
    rows = [(u, h) for u, html in hosts.items() for h in html] + [("http://new.example.org/", loud),
                                                                  ("http://new.example.org/", None)]
    pages = spark.createDataFrame(rows, "url string, html string").withColumn("bad", shouting("html"))
    blocked = judge_urls(pages, pages, rules=(("allow", "gov/"),)).where("verdict = 'block'")
    assert {r.host for r in blocked.collect()} == {"mall.example.com"}
