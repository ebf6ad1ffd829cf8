from __future__ import annotations

from martsmith.llm.url_reputation import host_reputation, judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_parts_and_rules(spark):
    cases = {
        None: ("", "", None), "": ("", "", None), "no-scheme.net/x": ("", "", None), "http://": ("", "", None),
        "http://A.NET": ("a.net", "", None), "http://a.net/": ("a.net", "/", "net/"), "x://bnet/": ("bnet", "/", None),
        "http://WWW.Example.net/en/a?b#c": ("www.example.net", "/en/a", "example.net/en/"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/"), "http://badexample.com/de/": ("badexample.com", "/de/", None),
        "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/"), "http://a.org?x=/fr/": ("a.org", "", None),
        "http://a.org/fr/#://b.net/": ("a.org", "/fr/", "org/fr/"), "http://é.org/fr/ü\n": ("é.org", "/fr/ü\n", "org/fr/")}
    pages = spark.createDataFrame([(n, url, "text", "own") for n, url in enumerate(cases)],
                                  "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in judge_urls(pages, RULES).collect()}
    for n, expected in enumerate(cases.values()):
        assert (got[n].host, got[n].path, got[n].rule) == expected
        assert got[n].verdict == RULES.get(expected[2], "allow")
    assert judge_urls(pages.filter("false"), RULES).count() == 0


def test_only_well_known_bad_hosts_are_blocked(spark):
    bad, good = "### *** " * 20, "plain words " * 20
    pages = [("spam.a.com", bad)] * 60 + [("once.b.com", bad)] + [(f"h{n}.c.com", good) for n in range(50) for _ in range(20)]
    table = spark.createDataFrame([(n, f"http://{h}/x", html) for n, (h, html) in enumerate(pages)],
                                  "page_id long, url string, html string")
    blocked = {r.host for r in judge_urls(table, {}).collect() if r.verdict == "block"}
    assert blocked == {"spam.a.com"}


def test_small_hosts_lean_on_their_domain(spark):
    pages = [(f"h{n}.bad.com", 1) for n in range(40) for _ in range(10)] + [(f"h{n}.good.com", 0) for n in range(40) for _ in range(10)]
    pages += [("new.bad.com", 0), ("new.good.com", 0)]
    shares = {r.host: r for r in host_reputation(spark.createDataFrame(pages, "host string, bad int")).collect()}
    assert shares["new.bad.com"].share > 0.5 > shares["new.good.com"].share
    assert all(0 <= r.share <= 1 and r.at_least <= r.share for r in shares.values())


def test_domains_are_registered_below_shared_suffixes(spark):
    suffixes = ("com", "co.uk", "com.au")
    pages = [(f"h{n}.{name}.{suffix}", bad) for suffix in suffixes for n in range(60) for name, bad in (("spam", 1), ("good", 0), ("fine", 0))]
    shares = {r.host: r.share for r in host_reputation(spark.createDataFrame(pages, "host string, bad int")).collect()}
    for suffix in suffixes:
        assert shares[f"h1.spam.{suffix}"] > 0.8 and shares[f"h1.good.{suffix}"] < 0.2, suffix
