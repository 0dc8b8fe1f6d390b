"""Rules against a plain loop over all rules, on places that are easy to confuse."""

import itertools

from smogline.llm import url_filters

RULES = [
    ("example.com", "/", "block"), ("example.com", "/en/", "allow"), ("www.example.com", "/en/", "block"),
    ("a.example.com", "", "allow"), ("com", "/wiki", "block"), ("Org", "/x/", "block"), ("org", "/x/", "allow"),
    ("net", "no-slash", "block"), ("a/b.com", "/", "block"), (None, "/", "block"), ("com", None, "block"), ("com", "/", None),
]


def expected(url):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        ends = [rest.find(c) for c in "/?#" if c in rest]
        host = rest[: min(ends, default=len(rest))]
        path = rest[len(host) :].split("?")[0].split("#")[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    best = None
    for rule_host, rule_path, verdict in RULES:
        if rule_host is None or rule_path is None or verdict is None:
            continue
        rule_host = rule_host.lower()
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path):
            rank = (len(rule_host + rule_path), len(rule_host), verdict == "block")
            if best is None or rank > best[0]:
                best = rank, rule_host + rule_path, verdict
    return host, path, *(best[1:] if best else (None, "allow"))


def test_every_place_gets_the_longest_rule(spark):
    hosts = ["example.com", "EXAMPLE.com", "www.example.com", "a.example.com", "b.a.example.com", "badexample.com", "com", "x.org", "org", "net",
             "a.net", "", "É.com", "example.com:80", "a..com", ".".join(["a"] * 3000) + ".com"]
    paths = ["", "/", "/en", "/en/", "/en/1?q=/en/", "/wiki", "/wikipedia#top", "/x/y://z", "?q", "#/en/", "/" + "en/" * 3000, "/a\n/b"]
    urls = [f"http://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "no scheme", "example.com/en/", "://example.com/en/", "\nhttp://example.com/"]
    urls += ["http://www.example.com/en/"] * 200
    rows = spark.createDataFrame([(k, u, "other") for k, u in enumerate(urls)], "id long, url string, note string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in url_filters.judge(rows, rules).collect()}
    assert got == {k: expected(u) for k, u in enumerate(urls)}


def test_without_rules_or_urls(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    rows = spark.createDataFrame([("http://a.com/",), (None,)], "url string")
    assert [r.verdict for r in url_filters.judge(rows, rules, default="block").collect()] == ["block", "block"]
    assert url_filters.judge(rows.limit(0), rules).collect() == []
